"""Reports over a history table: point-in-time views, profiles and soundness.

Validity is load time: a version is valid from the run that inserted it to
just before the run that closed it.  Per-key profiles are aggregations,
partial on the map side.  The reports that compare a version with its
neighbours number the versions within their key first (spreading a key with
many versions over many tasks) and then join on (K, position), whose keys
are unique, so no key is handled by one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histloom.functions.stamps import ntz
from histloom.operators.landing import DEFAULT_HOT_KEY_ROWS, number_within_key
from histloom.spec import HistorySpec

CURRENT = "sys_current_ind"
FROM = "sys_effective_from_dt"
TO = "sys_effective_to_dt"


def history_as_of(history: DataFrame, at: str) -> DataFrame:
    """Versions valid at load time ``at``: from <= at <= to (NULL bounds excluded)."""
    t = ntz(at)
    return history.where((F.col(FROM) <= t) & (F.col(TO) >= t))


def history_changes_since(history: DataFrame, since: str, spec: HistorySpec) -> DataFrame:
    """Versions a load touched after ``since``, for incremental downstream builds."""
    return history.where(F.col("sys_updated_dt") > ntz(since)).select(
        *spec.entity_key,
        spec.version,
        FROM,
        "sys_updated_dt",
        "sys_updated_by",
        CURRENT,
        "sys_source_deleted_ind",
    )


def key_version_counts(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per key: versions, open versions, whether ever deleted, covered span."""
    return history.groupBy(*spec.entity_key).agg(
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.count(F.when(F.col(CURRENT) == 1, 1)).cast("long").alias("n_current"),
        F.coalesce(F.bool_or(F.col("sys_source_deleted_ind") == 1), F.lit(False)).alias("ever_deleted"),
        F.min(FROM).alias("first_from"),
        F.max(TO).alias("last_to"),
    )


def deleted_entities(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Soft-deleted keys: no open version and a version closed by a delete."""
    per_key = history.groupBy(*spec.entity_key).agg(
        F.coalesce(F.bool_or(F.col(CURRENT) == 1), F.lit(False)).alias("_open"),
        F.max(F.when(F.col("sys_source_deleted_ind") == 1, F.col("sys_updated_dt"))).alias("deleted_at"),
        F.coalesce(F.bool_or(F.col("sys_source_deleted_ind") == 1), F.lit(False)).alias("_del"),
    )
    return per_key.where(~F.col("_open") & F.col("_del")).select(*spec.entity_key, "deleted_at")


def closed_only_keys(history: DataFrame, dkeys: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keys with only closed versions and no delete: landing them again fails a load."""
    per_key = history.groupBy(*spec.entity_key).agg(
        F.coalesce(F.bool_or(F.col(CURRENT) == 1), F.lit(False)).alias("_open"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.max(TO).alias("last_to_dt"),
    )
    keep = per_key.where(~F.col("_open")).select(*spec.entity_key, "n_versions", "last_to_dt")
    return keep.join(dkeys.select(*spec.entity_key), spec.entity_key, "left_anti").select(*keep.columns)


def history_overlaps(history: DataFrame, spec: HistorySpec, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Pairs of versions of one key whose validity intervals overlap (ends inclusive).

    Versions are numbered within their key by effective-from time.  The later
    versions that can overlap version ``a`` are then exactly positions
    ``a + 1 .. j``, where ``j`` counts the versions starting at or before the
    end of ``a``.  ``j`` comes from one sort of start and end events per key:
    starts at or before an end event are its position among all events less
    its position among end events.  Each range is exploded into candidate
    positions, which meet their version in an equi-join on (K, position).
    The work is proportional to the pairs found, a sound history yields no
    candidates, and every numbering spreads a hot key over many tasks.
    """
    key = spec.entity_key
    rows = history.where(F.col(FROM).isNotNull() & F.col(TO).isNotNull()).select(
        *key, F.col(FROM).alias("_from"), F.col(TO).alias("_to")
    )
    rows = rows.withColumn("_rid", F.monotonically_increasing_id())
    by_from = [F.col("_from").asc(), F.col("_to").asc(), F.col("_rid").asc()]
    numbered = number_within_key(rows, key, by_from, "_pos", hot_key_rows)

    starts = numbered.select(*key, F.col("_from").alias("_t"), F.lit(0).alias("_kind"), "_pos")
    ends = numbered.select(*key, F.col("_to").alias("_t"), F.lit(1).alias("_kind"), "_pos")
    event_order = [F.col("_t").asc(), F.col("_kind").asc(), F.col("_pos").asc()]
    events = number_within_key(starts.unionByName(ends), key, event_order, "_ev", hot_key_rows)
    end_rank = number_within_key(ends, key, event_order, "_er", hot_key_rows)
    reach = events.where(F.col("_kind") == 1).join(end_rank, [*key, "_t", "_kind", "_pos"], "inner").select(
        *key, "_pos", (F.col("_ev") - F.col("_er")).alias("_j")
    )
    candidates = (
        reach.where(F.col("_j") > F.col("_pos"))
        .select(*key, F.col("_pos").alias("_a_pos"), F.explode(F.sequence(F.col("_pos") + 1, F.col("_j"))).alias("_b_pos"))
    )
    a = numbered.select(*[F.col(k).alias("_a_" + k) for k in key], F.col("_pos").alias("_ap"), F.col("_from").alias("_af"), F.col("_to").alias("_at"))
    cond_a = F.col("_a_pos") == F.col("_ap")
    for k in key:
        cond_a = cond_a & (F.col(k) == F.col("_a_" + k))
    b = numbered.select(*[F.col(k).alias("_b_" + k) for k in key], F.col("_pos").alias("_bp"), F.col("_from").alias("_bf"), F.col("_to").alias("_bt"))
    cond_b = F.col("_b_pos") == F.col("_bp")
    for k in key:
        cond_b = cond_b & (F.col(k) == F.col("_b_" + k))
    pairs = candidates.join(a, cond_a, "inner").join(b, cond_b, "inner")
    return pairs.where((F.col("_bf") <= F.col("_at")) & (F.col("_af") <= F.col("_bt"))).select(
        F.lit(spec.table).alias("table_name"),
        F.col(spec.primary_key).cast("long").alias("record_key"),
        F.col(spec.environment).alias("sys_environment_name"),
        F.col("_af").alias("first_from"),
        F.col("_bf").alias("second_from"),
    )


def column_changes(history: DataFrame, spec: HistorySpec, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Per load day and payload column: version transitions, and how many changed the column.

    A transition is a version and the one before it in the same key, in
    order of effective-from time (then end time and token).  A column changed
    when the two values differ, NULL against a value counting as a change.
    Key and token columns are left out.  ``load_day`` is the day of the later
    version's effective-from time.

    Versions are numbered within their key (keys with more than
    ``hot_key_rows`` versions are spread over many tasks), and each version
    meets its predecessor in an equi-join on (K, position), whose keys are
    unique, so no key is handled by one task whole.
    """
    key = spec.entity_key
    cols = [c for c in spec.payload_columns if c not in (*spec.key, spec.version)]
    base = history.select(*key, FROM, TO, spec.version, *cols).withColumn("_rid", F.monotonically_increasing_id())
    order = [
        F.col(FROM).asc_nulls_last(),
        F.col(TO).asc_nulls_last(),
        F.col(spec.version).asc_nulls_last(),
        F.col("_rid").asc(),
    ]
    numbered = number_within_key(base, key, order, "_pos", hot_key_rows)
    prev = numbered.select(
        *[F.col(k).alias("_p_" + k) for k in key],
        (F.col("_pos") + 1).alias("_p_pos"),
        *[F.col(c).alias("_p_" + c) for c in cols],
    )
    cond = F.col("_pos") == F.col("_p_pos")
    for k in key:
        cond = cond & (F.col(k) == F.col("_p_" + k))
    pairs = numbered.join(prev, cond, "inner")
    changed = [
        F.sum(F.when(F.col(c).eqNullSafe(F.col("_p_" + c)), 0).otherwise(1)).cast("long").alias(c) for c in cols
    ]
    per_day = pairs.groupBy(F.to_date(FROM).alias("load_day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_transitions"), *changed
    )
    return per_day.unpivot(["load_day", "n_transitions"], cols, "column_name", "n_changed").select(
        F.lit(spec.table).alias("table_name"), "column_name", "load_day", "n_transitions", "n_changed"
    )
