"""Audit labels, load counts and the two checks that guard a publish.

Each landed row gets the labels whose condition holds:

* ``CTAS New Row``: rank 1, and the merged history N has a current version of
  its key stamped by this run;
* ``CTAS No Change``: rank 1, and N has a current version with another stamp;
* ``Duplicate In External Files``: rank above 1;
* ``Deleted From Source``: rank 1, and the key is deleted.

A row meeting none of them gets no label.  That is deliberate: the per-file
reconciliation then finds the file, and the load fails instead of hiding a
bad batch.

All label conditions are per key, so they are computed from one summary row
per key of N (:func:`current_version_flags`), which also yields the duplicate
check.  The load itself never labels rows one by one: duplicates per group are
the group's landed rows less its rank-1 rows, both plain aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histloom.functions.stamps import run_clock
from histloom.operators.hot_keys import join_by_key
from histloom.spec import (
    COUNT_GROUP,
    DELETED,
    DUPLICATE,
    LOAD_LOG_SCHEMA,
    NEW_ROW,
    NO_CHANGE,
    RANK_COLUMN,
    HistorySpec,
    Run,
)

CURRENT = "sys_current_ind"


def _out_columns(spec: HistorySpec) -> list[str]:
    return [*spec.key, spec.file_name, spec.environment, "sys_table_name", "sys_source_system_name"]


def current_version_flags(merged: DataFrame, spec: HistorySpec, run: Run) -> DataFrame:
    """Per K of N's current rows: their count and whether any is stamped now or before.

    A NULL stamp counts towards neither flag.
    """
    c = run_clock(run)
    return (
        merged.where(F.col(CURRENT) == 1)
        .groupBy(*spec.entity_key)
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_current"),
            F.coalesce(F.bool_or(F.col("sys_updated_dt") == c), F.lit(False)).alias("_now"),
            F.coalesce(F.bool_or(F.col("sys_updated_dt") != c), F.lit(False)).alias("_before"),
        )
    )


def _labelled(rows: DataFrame, spec: HistorySpec, text: str) -> DataFrame:
    return rows.select(*_out_columns(spec), F.lit(text).alias("count_desc"))


def _rank1(ranked: DataFrame) -> DataFrame:
    return ranked.where(F.col(RANK_COLUMN) == 1) if RANK_COLUMN in ranked.columns else ranked


def qa_new_rows(ranked: DataFrame, flags: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rank-1 rows whose key has a current version stamped by this run."""
    hit = flags.where(F.col("_now")).select(*spec.entity_key)
    return _labelled(_rank1(ranked).join(hit, spec.entity_key, "left_semi"), spec, NEW_ROW)


def qa_no_change(ranked: DataFrame, flags: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rank-1 rows whose key kept a current version from an earlier run."""
    hit = flags.where(F.col("_before")).select(*spec.entity_key)
    return _labelled(_rank1(ranked).join(hit, spec.entity_key, "left_semi"), spec, NO_CHANGE)


def qa_duplicates(ranked: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rows superseded by a newer row of the same key in this batch."""
    return _labelled(ranked.where(F.col(RANK_COLUMN) > 1), spec, DUPLICATE)


def qa_deleted(ranked: DataFrame, dkeys: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rank-1 rows whose key is deleted."""
    hit = dkeys.select(*spec.entity_key)
    return _labelled(_rank1(ranked).join(hit, spec.entity_key, "left_semi"), spec, DELETED)


def classify_landing(ranked: DataFrame, flags: DataFrame, dkeys: DataFrame, spec: HistorySpec) -> DataFrame:
    """Q: every landed row once per label whose condition holds.

    ``flags`` and ``dkeys`` have one row per key, so rows keep their number.
    """
    key, first = spec.entity_key, F.col(RANK_COLUMN) == 1
    per_key = flags.join(dkeys.select(*key).withColumn("_del", F.lit(True)), key, "full")
    newest = join_by_key(ranked.where(first), per_key, key, "left").select(*ranked.columns, "_now", "_before", "_del")
    # only a key's newest row depends on the key, so the others stay where they are
    none = F.lit(None).cast("boolean")
    known = newest.unionByName(ranked.where(~first).withColumns({"_now": none, "_before": none, "_del": none}))
    labels = F.array(
        F.when(first & F.col("_now"), NEW_ROW),
        F.when(first & F.col("_before"), NO_CHANGE),
        F.when(~first, DUPLICATE),
        F.when(first & F.col("_del"), DELETED),
    )
    return known.select(*_out_columns(spec), F.explode(F.array_compact(labels)).alias("count_desc"))


def unlabelled_rows(ranked: DataFrame, flags: DataFrame, dkeys: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rank-1 rows that meet no label condition: what makes the counts differ."""
    labelled = flags.where(F.col("_now") | F.col("_before")).select(*spec.entity_key)
    rows = _rank1(ranked)
    out = rows.join(labelled, spec.entity_key, "left_anti").join(
        dkeys.select(*spec.entity_key), spec.entity_key, "left_anti"
    )
    return out.select(*rows.columns)


def load_counts(classified: DataFrame) -> DataFrame:
    """Labelled rows per file, environment, table, source system and label."""
    return classified.groupBy(*COUNT_GROUP, "count_desc").agg(
        F.count(F.lit(1)).cast("long").alias("total_rows")
    )


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def load_counts_from_batch(
    landing: DataFrame,
    latest: DataFrame,
    flags: DataFrame,
    dkeys: DataFrame,
    spec: HistorySpec,
) -> DataFrame:
    """The same counts as ``load_counts(classify_landing(...))`` without per-row labels.

    Rank-1 rows are one per key and are labelled by two joins on K.  Rows
    above rank 1 are only counted: per group, landed rows less rank-1 rows.
    Every step is a partial aggregation or a join on unique keys.
    """
    group = list(COUNT_GROUP)
    key = spec.entity_key
    dels = dkeys.select(*key).withColumn("_del", F.lit(True))
    j = latest.join(flags, key, "left").join(dels, key, "left")
    labels = F.filter(
        F.array(
            F.when(F.col("_now"), F.lit(NEW_ROW)),
            F.when(F.col("_before"), F.lit(NO_CHANGE)),
            F.when(F.col("_del"), F.lit(DELETED)),
        ),
        lambda x: x.isNotNull(),
    )
    top = (
        j.select(*group, F.explode(labels).alias("count_desc"))
        .groupBy(*group, "count_desc")
        .agg(F.count(F.lit(1)).cast("long").alias("total_rows"))
    )
    landed = landing.groupBy(*group).agg(F.count(F.lit(1)).alias("_all"))
    firsts = latest.groupBy(*group).agg(F.count(F.lit(1)).alias("_first"))
    dup = (
        landed.join(firsts, _null_safe_on(landed, firsts, group), "left")
        .select(
            *[landed[c] for c in group],
            (landed["_all"] - F.coalesce(firsts["_first"], F.lit(0))).cast("long").alias("total_rows"),
        )
        .where(F.col("total_rows") > 0)
        .select(*group, F.lit(DUPLICATE).alias("count_desc"), "total_rows")
    )
    return top.unionByName(dup)


def duplicate_current_keys(merged: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keys with more than one current version; NULL groups with NULL."""
    return (
        merged.where(F.col(CURRENT) == 1)
        .groupBy(*spec.entity_key)
        .agg(F.count(F.lit(1)).cast("long").alias("n_current"))
        .where(F.col("n_current") > 1)
    )


def log_rows(counts: DataFrame, run: Run) -> DataFrame:
    """Load counts stamped as load-log rows of this run."""
    return counts.select(
        F.lit(run.batch_id).alias("batch_id"),
        F.col("sys_file_name").alias("dest_file_name"),
        F.col("sys_environment_name").alias("environment_name"),
        F.col("sys_table_name").alias("table_name"),
        F.col("sys_source_system_name").alias("source_system_name"),
        F.col("count_desc"),
        F.col("total_rows").cast("long"),
        run_clock(run).alias("sys_inserted_dt"),
        F.lit(run.pipeline_run_id).cast("string").alias("sys_inserted_by"),
        F.lit(run.parent_pipeline_run_id).cast("string").alias("parent_pipeline_run_id"),
    ).select(*LOAD_LOG_SCHEMA.fieldNames())


def logged_per_file(log: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Logged rows per batch and file, read back from the log; split groups add up."""
    rows = log if batch_id is None else log.where(F.col("batch_id") == batch_id)
    return rows.groupBy("batch_id", "dest_file_name").agg(
        F.sum("total_rows").cast("long").alias("total_rows")
    )


def reconcile_counts(landed: DataFrame, logged: DataFrame) -> DataFrame:
    """Landed (file, rows) pairs that equal no logged pair (EXCEPT DISTINCT, NULL = NULL)."""
    a = landed.select(F.col("sys_file_name"), F.col("total_rows").cast("long"))
    b = logged.select(F.col("dest_file_name").alias("sys_file_name"), F.col("total_rows").cast("long"))
    return a.subtract(b)


def counts_per_file(counts: DataFrame) -> DataFrame:
    """Sum of load counts per file, as a run would log them."""
    return counts.groupBy("sys_file_name").agg(F.sum("total_rows").cast("long").alias("total_rows"))


def log_history_consistency(log: DataFrame, histories: dict[str, tuple[DataFrame, HistorySpec]]) -> DataFrame:
    """Logged new-row counts that differ from the versions the history holds.

    Each 'CTAS New Row' group of the log should match the history rows of its
    file and environment that start at the run clock.
    """
    groups = (
        log.where(F.col("count_desc") == NEW_ROW)
        .groupBy("batch_id", "table_name", "dest_file_name", "environment_name", "sys_inserted_dt")
        .agg(F.sum("total_rows").cast("long").alias("logged"))
    )
    out = None
    for name, (history, spec) in histories.items():
        stored = history.groupBy(spec.file_name, spec.environment, "sys_effective_from_dt").agg(
            F.count(F.lit(1)).cast("long").alias("stored")
        )
        g = groups.where(F.col("table_name") == name)
        cond = (
            (g["dest_file_name"] == stored[spec.file_name])
            & (g["environment_name"] == stored[spec.environment])
            & (g["sys_inserted_dt"] == stored["sys_effective_from_dt"])
        )
        part = (
            g.join(stored, cond, "left")
            .select(
                g["batch_id"],
                g["table_name"],
                g["dest_file_name"],
                g["environment_name"],
                g["logged"],
                F.coalesce(stored["stored"], F.lit(0)).cast("long").alias("stored"),
            )
            .where(F.col("logged") != F.col("stored"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def load_log_summary(log: DataFrame) -> DataFrame:
    """Log totals per table, label and load day, with distinct batches and files."""
    return log.groupBy(
        "table_name", "count_desc", F.to_date("sys_inserted_dt").alias("load_date")
    ).agg(
        F.sum("total_rows").cast("long").alias("total_rows"),
        F.countDistinct("batch_id").cast("long").alias("n_batches"),
        F.countDistinct("dest_file_name").cast("long").alias("n_files"),
    )
