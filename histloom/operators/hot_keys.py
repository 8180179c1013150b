"""Joins that don't gather a key's rows in one task.

A shuffled join sends all rows of a key to one task.  Where one key holds a large
part of the rows, that task sets the time of the job.  Here such keys are found
first.  They are few by definition, so what they match is sent to every task and
their rows stay where they are; all other keys join as usual.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: A key is hot if it has more rows than this, and more than a thousandth of all.
HOT_ROWS = 100_000
MAX_HOT_KEYS = 1_000


def hot_keys(rows: DataFrame, key: list[str], hot_rows: int = HOT_ROWS) -> DataFrame | None:
    """The hot keys of ``rows``, at most :data:`MAX_HOT_KEYS`; None if there are none.

    NULL keys match nothing in a join and are never hot.
    """
    counts = rows.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    most = counts.orderBy(F.desc("_n")).limit(MAX_HOT_KEYS).collect()
    if not most:
        return None
    return rows.sparkSession.createDataFrame([tuple(r[k] for k in key) for r in most], rows.select(*key).schema)


def join_by_key(rows: DataFrame, found: DataFrame, key: list[str], how: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``rows`` joined on ``key`` with ``found``, which has each key at most once.

    ``how`` is ``left``, ``left_semi`` or ``left_anti``.
    """
    hot = hot_keys(rows, key, hot_rows)
    if hot is None:
        return rows.join(found, key, how)
    hot = F.broadcast(hot.select(*(F.col(k).alias(f"_hot_{k}") for k in key)))

    def on(side: DataFrame):
        return reduce(lambda a, b: a & b, [side[k] == hot[f"_hot_{k}"] for k in key])

    few = F.broadcast(found.join(hot, on(found), "left_semi"))
    here = rows.join(hot, on(rows), "left_semi").join(few, key, how)
    moved = rows.join(hot, on(rows), "left_anti").join(found, key, how)
    return here.unionByName(moved)
