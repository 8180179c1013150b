"""Operators on landed rows: ranking, newest row per key and landing reports.

Landed rows are ranked per entity key K, newest file first.  A key may repeat
many times in one batch, and one key can hold a large share of all landed
rows, so nothing here sends a whole key to one task without need:

* :func:`latest_per_key` keeps rank 1 with ``row_number() = 1``, which Spark
  plans as a partial top-1 per key before the shuffle (``WindowGroupLimit``),
  so a hot key is reduced to one row per map task before it moves.
* :func:`rank_landing` numbers every row with :func:`number_within_key`.
  Keys with more rows than ``hot_key_rows`` are split out and numbered
  through a range-partitioned global sort, which spreads one key over many
  tasks; the rest use a plain window.  Both paths number rows in the same total order, so rank 1 is the
  row :func:`latest_per_key` keeps.

The order within a key is file time descending with NULL last, then file name
and version token descending, then a row id; ties on file time are open, and
this order makes them repeatable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histloom.functions.keys import key_not_null
from histloom.sources import files as fsx
from histloom.spec import RANK_COLUMN, HistorySpec

ROW_ID = "_row_id"

# A key with more landed rows than this is numbered through the range path, whose
# tasks get about as many rows each: wide rows, so this bounds the memory of a task.
DEFAULT_HOT_KEY_ROWS = 100_000
# At most this many hot keys are broadcast when splitting them out; more keys
# than that take a shuffled join instead.
MAX_BROADCAST_KEYS = 1_000_000
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_row_id(landing: DataFrame) -> DataFrame:
    """Adds a row id used only to order rows that tie on everything else."""
    return landing.withColumn(ROW_ID, F.monotonically_increasing_id())


def landing_order(spec: HistorySpec) -> list[Column]:
    """Newest first: file time (NULL last), file name, token, then row id."""
    return [
        F.col(spec.file_dt).desc_nulls_last(),
        F.col(spec.file_name).desc_nulls_last(),
        F.col(spec.version).desc_nulls_last(),
        F.col(ROW_ID).asc(),
    ]


def _window_number(rows: DataFrame, key: list[str], order: list[Column], out: str) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn(out, F.row_number().over(w).cast("long"))


def _range_number(
    rows: DataFrame,
    key: list[str],
    order: list[Column],
    out: str,
    n_rows: int,
    n_keys: int,
    hot_key_rows: int,
) -> DataFrame:
    """Numbers rows of hot keys with a global sort instead of one task per key.

    Rows are range partitioned on (K, order), so a key may span several
    partitions.  Spark samples the rows to choose the ranges, so two runs may
    choose differently; the sorted rows are therefore written to shared storage
    once, and both the counts and the result read them from there.  After the sort, ``monotonically_increasing_id`` gives each row
    its partition and position.  A table of (K, partition) counts gives each
    partition's offset within its key.  It has at most ``n_keys + parts`` rows
    (each partition boundary splits at most one key), a bound known before it
    is built, so it is broadcast when that bound is under
    :data:`MAX_BROADCAST_KEYS` and joined by shuffle otherwise.
    """
    parts = max(1, math.ceil(n_rows / hot_key_rows))
    full = [*(F.col(k).asc_nulls_first() for k in key), *order]
    placed = (
        rows.repartitionByRange(parts, *full)
        .sortWithinPartitions(*full)
        .withColumn("_nwk_pos", F.monotonically_increasing_id())
        .withColumn("_nwk_part", F.shiftright("_nwk_pos", _POSITION_BITS))
        .withColumn("_nwk_idx", F.col("_nwk_pos").bitwiseAND((1 << _POSITION_BITS) - 1))
    )
    path = fsx.scratch_root(rows.sparkSession, "numbered")
    placed.write.parquet(path)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(path)
    spans = placed.groupBy(*key, "_nwk_part").agg(
        F.count(F.lit(1)).alias("_nwk_cnt"), F.min("_nwk_idx").alias("_nwk_first")
    )
    before = Window.partitionBy(*key).orderBy("_nwk_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_nwk_off", F.coalesce(F.sum("_nwk_cnt").over(before), F.lit(0)))
    # Renamed, since the spans come from ``placed`` and are joined back to it.
    s = spans.select(
        *[F.col(k).alias("_nwk_s_" + k) for k in key],
        F.col("_nwk_part").alias("_nwk_s_part"),
        "_nwk_off",
        "_nwk_first",
    )
    if n_keys + parts <= MAX_BROADCAST_KEYS:
        s = F.broadcast(s)
    cond = placed["_nwk_part"] == s["_nwk_s_part"]
    for k in key:
        cond = cond & placed[k].eqNullSafe(s["_nwk_s_" + k])
    return placed.join(s, cond, "inner").select(
        *[placed[c] for c in rows.columns],
        (s["_nwk_off"] + (placed["_nwk_idx"] - s["_nwk_first"]) + 1).cast("long").alias(out),
    )


def number_within_key(
    rows: DataFrame,
    key: list[str],
    order: list[Column],
    out: str,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Adds ``out``: 1, 2, ... within each key in ``order``, which must be a total order.

    Runs one aggregation up front to find keys with more than ``hot_key_rows``
    rows.  Those are numbered through a range-partitioned sort, which spreads
    one key over many tasks; the rest use a plain window.  NULL key values
    group with NULL.
    """
    cols = rows.columns
    clash = [c for c in cols if c == out or c.startswith("_nwk_")]
    if clash:
        raise ValueError(f"columns {clash} clash with the numbering's own columns")
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_nwk_n"))
    hot = counts.where(F.col("_nwk_n") > hot_key_rows)
    n_hot, hot_rows_total = hot.agg(F.count(F.lit(1)), F.coalesce(F.sum("_nwk_n"), F.lit(0))).first()
    if n_hot == 0:
        return _window_number(rows, key, order, out).select(*cols, out)
    # The hot keys come from ``rows`` itself; renamed, so the join is not a self-join.
    hot_keys = hot.select(*[F.col(k).alias("_nwk_hot_" + k) for k in key])
    if n_hot <= MAX_BROADCAST_KEYS:
        hot_keys = F.broadcast(hot_keys)
    on = None
    for k in key:
        term = rows[k].eqNullSafe(hot_keys["_nwk_hot_" + k])
        on = term if on is None else on & term
    normal = rows.join(hot_keys, on, "left_anti")
    heavy = rows.join(hot_keys, on, "left_semi")
    numbered = _window_number(normal, key, order, out).select(*cols, out)
    numbered_heavy = _range_number(heavy, key, order, out, hot_rows_total, n_hot, hot_key_rows)
    return numbered.unionByName(numbered_heavy.select(*cols, out))


def rank_landing(
    landing: DataFrame,
    spec: HistorySpec,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Adds ``key_sequence_num``: 1, 2, ... within K, newest file first.

    Every landed row is kept; keys with more than ``hot_key_rows`` rows are
    spread over many tasks (see :func:`number_within_key`).
    """
    numbered = number_within_key(
        with_row_id(landing), spec.entity_key, landing_order(spec), RANK_COLUMN, hot_key_rows
    )
    return numbered.select(*landing.columns, RANK_COLUMN)


def latest_per_key(landing: DataFrame, spec: HistorySpec) -> DataFrame:
    """The newest landed row of each K (rank 1), all landing columns kept."""
    w = Window.partitionBy(*spec.entity_key).orderBy(*landing_order(spec))
    return (
        with_row_id(landing)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*landing.columns)
    )


def batch_row_count(landing: DataFrame) -> DataFrame:
    """One row with ``n``, the number of landed rows (repeats and NULLs included)."""
    return landing.agg(F.count(F.lit(1)).cast("long").alias("n"))


def is_empty(landing: DataFrame) -> bool:
    """The load's gate: True when nothing landed."""
    return landing.isEmpty()


def landed_per_file(landing: DataFrame, spec: HistorySpec | None = None) -> DataFrame:
    """Rows landed per file, all ranks; a NULL name is one group."""
    file_name = spec.file_name if spec else "sys_file_name"
    return landing.groupBy(file_name).agg(F.count(F.lit(1)).cast("long").alias("total_rows"))


def top_landed_keys(landing: DataFrame, spec: HistorySpec, k: int = 100) -> DataFrame:
    """Keys with the most landed rows; ties at the cut are all kept.

    The per-key statistics are partial aggregations (a hot key collapses on the
    map side).  The cut is the k-th largest count, found with a top-k that
    brings ``k`` numbers to the driver.
    """
    key = spec.entity_key
    stats = landing.groupBy(*key).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.countDistinct(spec.file_name).cast("long").alias("n_files"),
        F.max(spec.file_dt).alias("latest_file_dt"),
    )
    top = stats.select("n_rows").orderBy(F.desc("n_rows")).limit(k).collect()
    if len(top) < k:
        return stats
    return stats.where(F.col("n_rows") >= top[-1]["n_rows"])


def approx_keys_per_file(landing: DataFrame, spec: HistorySpec, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct non-NULL keys per file (HyperLogLog++)."""
    key = spec.entity_key
    k = F.when(key_not_null(key), F.struct(*key))
    return landing.groupBy(spec.file_name).agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.approx_count_distinct(k, rsd).cast("long").alias("_approx"),
    ).select(
        spec.file_name,
        "total_rows",
        F.least(F.col("_approx"), F.col("total_rows")).alias("approx_keys"),
    )


LANDING_PROBLEMS = ("null key", "null environment", "null ts", "null file time")


def validate_landing(landing: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per landed row and problem that breaks a load.

    Problems: NULL primary key, NULL environment, NULL version token, NULL file
    time.  One pass over landing; rows without problems give nothing.
    """
    checks = [
        (F.col(spec.primary_key).isNull(), LANDING_PROBLEMS[0]),
        (F.col(spec.environment).isNull(), LANDING_PROBLEMS[1]),
        (F.col(spec.version).isNull(), LANDING_PROBLEMS[2]),
        (F.col(spec.file_dt).isNull(), LANDING_PROBLEMS[3]),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(p)) for c, p in checks]), lambda x: x.isNotNull())
    return landing.select(
        F.lit(spec.table).alias("table_name"),
        F.col(spec.primary_key).cast("long").alias("record_key"),
        F.col(spec.environment).alias("sys_environment_name"),
        F.col(spec.file_name).alias("sys_file_name"),
        F.explode(problems).alias("problem"),
    )
