"""Places of rows in a total order, by a radix sort that no task sees whole.

Keys are read as digits, the last digit first.  Each pass is a counting sort.  Rows are
counted for each block and digit.  A running sum over digits, and over blocks within a
digit, gives each block its first place for each digit.  A row's new place is that place
plus its rank in the block among rows of the same digit, so equal digits keep their order.
Blocks hold a fixed number of places, so the work of a task does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histloom.llm.common import Steps, unused_name

DIGIT_BITS = 11
#: A block holds two to this power places.
BLOCK_BITS = 18


def _digits(key: Column) -> list[Column]:
    """The digits of a 64-bit integer, lowest first; negative numbers come before others."""
    unsigned = key.bitwiseXOR(F.lit(-(1 << 63)))
    return [F.shiftrightunsigned(unsigned, at).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int") for at in range(0, 64, DIGIT_BITS)]


def ranked(rows: DataFrame, *keys: Column, name: str = "rank") -> DataFrame:
    """``rows`` with their place, from 1, in the ascending order of integer ``keys``.

    The first key counts most; rows with equal keys get different places in any order.
    Keys must not be null.  The result is stored.
    """
    steps = Steps()
    block, place, digit, start, within = unused_name(rows, "block", "place", "digit", "start", "within")
    found = [d for key in reversed(keys) for d in _digits(key)]
    number = F.monotonically_increasing_id()
    table = steps.stored(rows.withColumns({block: F.shiftright(number, 33), place: number}), "sorted")
    ends = table.agg(*(f(d).alias(f"{f.__name__}_{i}") for i, d in enumerate(found) for f in (F.min, F.max))).first()
    varied = [d for i, d in enumerate(found) if ends[f"min_{i}"] != ends[f"max_{i}"]]
    # without any difference, one pass over a constant digit still numbers the rows
    for value in varied or [F.lit(0)]:
        given = table.withColumn(digit, value)
        counts = steps.stored(given.groupBy(digit, block).count(), "counts")
        # at most one row for each value of a digit
        totals = counts.groupBy(digit).agg(F.sum("count").alias("total"))
        before = totals.select(digit, (F.sum("total").over(Window.orderBy(digit)) - F.col("total")).alias("before"))
        earlier = F.sum("count").over(Window.partitionBy(digit).orderBy(block)) - F.col("count")
        starts = counts.withColumn("earlier", earlier).join(F.broadcast(before), digit).select(
            digit, block, (F.col("before") + F.col("earlier")).alias(start))
        order = F.row_number().over(Window.partitionBy(digit, block).orderBy(place)) - 1
        moved = given.withColumn(within, order).join(starts, [digit, block]).withColumn(place, F.col(start) + F.col(within))
        moved = moved.withColumn(block, F.shiftright(place, BLOCK_BITS))
        table = steps.stored(moved.select(*rows.columns, block, place), "sorted")
    steps.drop(rows.sparkSession, "counts")
    return table.select(*rows.columns, (F.col(place) + 1).alias(name))
