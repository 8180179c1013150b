"""Checks that compare histories with each other and loads with earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histloom.spec import AUDIT_LABELS

#: Keys are dealt to so many groups, which are compared by checksum first.
CHECKSUM_GROUPS = 4096
NORM_RUNS, LEAST_RUNS, UNUSUAL_SPREADS = 28, 7, 5
ONLY_LEFT, ONLY_RIGHT, CHANGED = "only in original", "only in copy", "changed"


def _checksums(rows: DataFrame, group: Column) -> DataFrame:
    row = F.xxhash64(*(c for name in rows.columns for c in (name, F.isnull(name))))
    return rows.groupBy(group.alias("_group")).agg(F.sum(row.cast("decimal(20,0)")).alias("_sum"), F.count("*").alias("_n"))


def differences(original: DataFrame, copy: DataFrame, key: list[str]) -> DataFrame:
    """Rows that one of two tables lacks or has with other values, and which columns differ.

    ``key`` identifies a row and is never NULL.  Only groups of keys whose checksums
    differ are compared row by row, so nearly equal tables hardly move any rows.
    """
    columns = original.columns
    copy = copy.select(*columns)
    group = F.pmod(F.xxhash64(*key), F.lit(CHECKSUM_GROUPS))
    a, b = _checksums(original, group), _checksums(copy, group).withColumnsRenamed({"_sum": "_sum_b", "_n": "_n_b"})
    unlike = a.join(b, "_group", "full").where(~(F.col("_sum").eqNullSafe(F.col("_sum_b")) & F.col("_n").eqNullSafe(F.col("_n_b")))).select("_group")
    unlike = F.broadcast(unlike)  # at most CHECKSUM_GROUPS rows

    def suspects(rows: DataFrame, name: str) -> DataFrame:
        kept = rows.withColumn("_group", group).join(unlike, "_group", "left_semi")
        return kept.select(*key, F.struct(*(c for c in columns if c not in key)).alias(name))

    both = suspects(original, "_a").join(suspects(copy, "_b"), key, "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), c) for c in columns if c not in key)))
    difference = F.when(F.col("_b").isNull(), ONLY_LEFT).when(F.col("_a").isNull(), ONLY_RIGHT).when(F.size(changed) > 0, CHANGED)
    return both.select(*key, difference.alias("difference"), F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), changed).alias("changed_columns")).where("difference is not null")


def _median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of the middle two."""
    in_order, n = F.sort_array(values), F.size(values)
    return (F.get(in_order, F.floor((n - 1) / 2).cast("int")) + F.get(in_order, F.floor(n / 2).cast("int"))) / 2


def unusual_counts(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per load run and audit label: rows logged, the norm of the runs before, and whether the run departs from it.

    ``runs`` has a row per attempt.  The norm is the median of up to :data:`NORM_RUNS`
    earlier runs of the same table, the spread the median distance from it.
    """
    run = ["pipeline_run_id", "table_name"]
    started = runs.groupBy(*run).agg(F.min("started_dt").alias("started_dt"))
    each = started.withColumn("count_desc", F.explode(F.array(*map(F.lit, AUDIT_LABELS))))
    logged = log.groupBy(F.col("sys_inserted_by").alias(run[0]), run[1], "count_desc").agg(F.sum("total_rows").alias("total_rows"))
    totals = each.join(logged, [*run, "count_desc"], "left").withColumn("total_rows", F.coalesce("total_rows", F.lit(0)).cast("long"))
    before = Window.partitionBy("table_name", "count_desc").orderBy("started_dt", "pipeline_run_id").rowsBetween(-NORM_RUNS, -1)
    known = totals.withColumn("_before", F.collect_list("total_rows").over(before))
    enough = F.size("_before") >= LEAST_RUNS
    known = known.withColumn("norm", F.when(enough, _median(F.col("_before"))))
    known = known.withColumn("spread", F.when(enough, _median(F.transform("_before", lambda n: F.abs(n - F.col("norm"))))))
    unusual = F.abs(F.col("total_rows") - F.col("norm")) > UNUSUAL_SPREADS * F.greatest("spread", F.lit(1.0))
    return known.select(*run, "count_desc", "started_dt", "total_rows", "norm", "spread", F.coalesce(unusual, F.lit(False)).alias("is_unusual"))
