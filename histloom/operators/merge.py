"""The type 2 merge: carry, expire, soft-delete and insert versions.

For a history row h, matching on K with plain equality (NULL never matches):

* ``deleted(h)``: K(h) is in the deleted keys D;
* ``changed(h)``: some landed row of K(h), of any rank, has a token other
  than h's and a file time later than h's.

Current rows split into carry (neither), expire (changed, not deleted) and
soft-delete (deleted).  Closed rows are carried unchanged, rows whose current
flag is neither 0 nor 1 vanish, and the newest landed row of a key becomes a
new version when its key is not deleted and no version of the key, open or
closed, has its token or a file time at or after its own.

Plan shape.  ``changed(h)`` needs, per key, only the two newest distinct
tokens with the latest file time of each (:func:`change_summary`): if h's token
is one of them, the other decides.  The summary is built from landing by a
pre-aggregation on (K, token) and a partial top-2 per key, so its size is one
row per landed key and a hot key never reaches one task whole.  History is
then joined once to the summary and to D, both unique per key, and one
``CASE`` cascade restamps every row.  Inserts take one anti join against the
versions' (K, token, file time), with ``same token OR file not later`` as the
residual condition, and one anti join against D.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histloom.functions.keys import key_equal, key_not_null
from histloom.functions.stamps import end_time, flag, label, open_end, run_clock
from histloom.operators.hot_keys import join_by_key
from histloom.operators.sizing import MAX_LOOKUP_ROWS, broadcast_if_small
from histloom.spec import DELETE_LABEL, INSERT_LABEL, UPDATE_LABEL, HistorySpec, Run

CURRENT = "sys_current_ind"
BRANCH = "_branch"
#: Landed keys up to this many are sent to the closed versions; more are matched by moving both.
MAX_LANDED_KEYS = 10 * MAX_LOOKUP_ROWS
BRANCHES = ("carry_closed", "carry_current", "expire_update", "expire_delete", "insert")


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions: ``sys_current_ind = 1``."""
    return history.where(F.col(CURRENT) == 1)


def closed_rows(history: DataFrame) -> DataFrame:
    """Closed versions, which a load carries unchanged: ``sys_current_ind = 0``."""
    return history.where(F.col(CURRENT) == 0)


def change_summary(ranked_or_landing: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per K, the two newest distinct tokens as ``_changes: array<struct<ts, dt>>``.

    Rows with a NULL key, token or file time can never satisfy ``changed`` and
    are left out.
    """
    key = spec.entity_key
    usable = ranked_or_landing.where(
        key_not_null(key) & F.col(spec.version).isNotNull() & F.col(spec.file_dt).isNotNull()
    )
    per_token = usable.groupBy(*key, spec.version).agg(F.max(spec.file_dt).alias("_mdt"))
    w = Window.partitionBy(*key).orderBy(F.desc("_mdt"), F.desc(spec.version))
    top = per_token.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    return top.groupBy(*key).agg(
        F.collect_list(
            F.struct(F.col(spec.version).alias("ts"), F.col("_mdt").alias("dt"))
        ).alias("_changes")
    )


def _flags(history: DataFrame, changes: DataFrame, dkeys: DataFrame, spec: HistorySpec) -> DataFrame:
    key = spec.entity_key
    dels = dkeys.select(*key).withColumn("_del", F.lit(True))
    joined = history.join(changes, key, "left").join(dels, key, "left")
    changed = F.exists(
        "_changes",
        lambda c: (c["ts"] != F.col(spec.version)) & (c["dt"] > F.col(spec.file_dt)),
    )
    return joined.withColumn("_changed", F.coalesce(changed, F.lit(False))).withColumn(
        "_deleted", F.coalesce(F.col("_del"), F.lit(False))
    )


def _restamp(flagged: DataFrame, spec: HistorySpec, run: Run) -> DataFrame:
    """One CASE cascade over current and closed rows; other flag values vanish."""
    cur = F.col(CURRENT) == 1
    dele = cur & F.col("_deleted")
    upd = cur & ~F.col("_deleted") & F.col("_changed")
    ends = dele | upd
    branch = (
        F.when(F.col(CURRENT) == 0, "carry_closed")
        .when(dele, "expire_delete")
        .when(upd, "expire_update")
        .when(cur, "carry_current")
    )
    stamped = {
        "sys_effective_to_dt": F.when(ends, end_time(run)).otherwise(F.col("sys_effective_to_dt")),
        CURRENT: F.when(ends, flag(0)).otherwise(F.col(CURRENT)),
        "sys_source_deleted_ind": F.when(dele, flag(1))
        .when(upd, flag(0))
        .otherwise(F.col("sys_source_deleted_ind")),
        "sys_updated_dt": F.when(ends, run_clock(run)).otherwise(F.col("sys_updated_dt")),
        "sys_updated_by": F.when(dele, label(DELETE_LABEL))
        .when(upd, label(UPDATE_LABEL))
        .otherwise(F.col("sys_updated_by")),
    }
    cols: list[Column] = [
        stamped[c].alias(c) if c in stamped else F.col(c) for c in spec.history_columns
    ]
    return flagged.select(*cols, branch.alias(BRANCH)).where(F.col(BRANCH).isNotNull())


def _prefixed(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def _versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    return _prefixed(history, [*spec.entity_key, spec.version, spec.file_dt], "_h_")


def _version_cond(rows: DataFrame, versions: DataFrame, spec: HistorySpec) -> Column:
    return key_equal_prefixed(rows, versions, spec.entity_key, "_h_")


def key_equal_prefixed(left: DataFrame, right: DataFrame, key: list[str], prefix: str) -> Column:
    """``left.k = right.<prefix>k`` for every key column; NULL never matches."""
    cond = None
    for c in key:
        term = left[c] == right[prefix + c]
        cond = term if cond is None else cond & term
    return cond


def drop_seen_versions(ranked: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Landed rows whose token matches no version of their key, open or closed."""
    v = _versions(history, spec)
    cond = _version_cond(ranked, v, spec) & (ranked[spec.version] == v["_h_" + spec.version])
    return ranked.join(v, cond, "left_anti")


def drop_stale_files(ranked: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Landed rows whose file is later than that of every version of their key.

    Only the latest file of a key matters, so history is cut to one row per key first.
    """
    latest = history.groupBy(*spec.entity_key).agg(F.max(spec.file_dt).alias("_latest"))
    known = join_by_key(ranked, latest, spec.entity_key, "left")
    return known.where(~F.coalesce(F.col(spec.file_dt) <= F.col("_latest"), F.lit(False))).select(*ranked.columns)


def drop_deleted_keys(rows: DataFrame, dkeys: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rows whose key is not in D; a NULL key stays."""
    return join_by_key(rows, dkeys.select(*spec.entity_key), spec.entity_key, "left_anti").select(*rows.columns)


def _unlike_versions(latest: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    v = _versions(history, spec)
    cond = _version_cond(latest, v, spec) & (
        (latest[spec.version] == v["_h_" + spec.version])
        | (latest[spec.file_dt] <= v["_h_" + spec.file_dt])
    )
    return latest.join(v, cond, "left_anti")


def insertable(
    latest: DataFrame, history: DataFrame, dkeys: DataFrame, spec: HistorySpec, older: DataFrame | None = None
) -> DataFrame:
    """Newest landed rows that pass every insert rule: new token, later file, key not deleted.

    ``older`` holds further versions.  If the landed keys are few, they are sent to
    it, so that only versions of landed keys move.

    One anti join on K with ``same token OR file not later`` rejects exactly
    what the two separate rules reject, NULLs included, since ``TRUE OR NULL``
    is TRUE and ``NULL OR NULL`` rejects nothing.
    """
    fresh = _unlike_versions(latest, history, spec)
    if older is not None:
        key = spec.entity_key
        landed = broadcast_if_small(latest.select(*key), MAX_LANDED_KEYS)
        fresh = _unlike_versions(fresh, older.select(*key, spec.version, spec.file_dt).join(landed, key, "left_semi"), spec)
    return fresh.join(dkeys.select(*spec.entity_key), spec.entity_key, "left_anti").select(*latest.columns)


def stamp_inserts(rows: DataFrame, spec: HistorySpec, run: Run) -> DataFrame:
    """Stamps rows as new open versions of this run."""
    return rows.select(
        *spec.carried_columns,
        run_clock(run).alias("sys_effective_from_dt"),
        open_end().alias("sys_effective_to_dt"),
        flag(1).alias("sys_current_ind"),
        flag(0).alias("sys_source_deleted_ind"),
        run_clock(run).alias("sys_inserted_dt"),
        F.col(spec.run_id).alias("sys_inserted_by"),
        run_clock(run).alias("sys_updated_dt"),
        label(INSERT_LABEL).alias("sys_updated_by"),
    )


def open_versions(
    latest: DataFrame,
    history: DataFrame,
    dkeys: DataFrame,
    spec: HistorySpec,
    run: Run,
    older: DataFrame | None = None,
) -> DataFrame:
    """Branch insert: newest landed rows that pass every rule, stamped as open."""
    return stamp_inserts(insertable(latest, history, dkeys, spec, older), spec, run)


def flag_current(
    history: DataFrame, changes: DataFrame, dkeys: DataFrame, spec: HistorySpec, run: Run
) -> DataFrame:
    """Current rows restamped, with the branch each one took in ``_branch``."""
    h = current_rows(history.select(*spec.history_columns))
    return _restamp(_flags(h, changes, dkeys, spec), spec, run)


def unchanged_current(
    history: DataFrame, changes: DataFrame, dkeys: DataFrame, spec: HistorySpec, run: Run
) -> DataFrame:
    """Current versions that this batch neither changes nor deletes, unchanged."""
    out = flag_current(history, changes, dkeys, spec, run)
    return out.where(F.col(BRANCH) == "carry_current").drop(BRANCH)


def expire_updated(
    history: DataFrame, changes: DataFrame, dkeys: DataFrame, spec: HistorySpec, run: Run
) -> DataFrame:
    """Current versions replaced by a newer landed token, closed as updated."""
    out = flag_current(history, changes, dkeys, spec, run)
    return out.where(F.col(BRANCH) == "expire_update").drop(BRANCH)


def expire_deleted(
    history: DataFrame, dkeys: DataFrame, spec: HistorySpec, run: Run, changes: DataFrame | None = None
) -> DataFrame:
    """Current versions of deleted keys, closed and flagged as deleted.

    A delete wins over any landed change, so the landing summary is optional.
    """
    h = current_rows(history.select(*spec.history_columns))
    flagged = h.join(dkeys.select(*spec.entity_key), spec.entity_key, "left_semi").select(
        *spec.history_columns, F.lit(True).alias("_deleted"), F.lit(False).alias("_changed")
    )
    return _restamp(flagged, spec, run).drop(BRANCH)


def close_versions(
    history: DataFrame, changes: DataFrame, dkeys: DataFrame, spec: HistorySpec, run: Run
) -> DataFrame:
    """Current versions ended by an update or a delete, restamped."""
    out = flag_current(history, changes, dkeys, spec, run)
    return out.where(F.col(BRANCH).isin("expire_update", "expire_delete")).drop(BRANCH)


def merge_history(
    history: DataFrame,
    latest: DataFrame,
    changes: DataFrame,
    dkeys: DataFrame,
    spec: HistorySpec,
    run: Run,
    colocated: bool = False,
    with_branch: bool = False,
    older: DataFrame | None = None,
) -> DataFrame:
    """N: the next history, as history restamped plus the inserts.

    ``latest`` holds the newest landed row per key, ``changes`` the
    :func:`change_summary` of all landed rows and ``dkeys`` the distinct deleted
    keys.  With ``colocated`` (history stored bucketed on K, so the joins need
    no shuffle of it) every history row goes through the one cascade; otherwise
    closed rows bypass the joins, so only current rows are shuffled.  ``older``
    holds closed versions stored elsewhere: they are compared with landed rows but
    are not part of the result.
    """
    h = history.select(*spec.history_columns)
    if colocated:
        restamped = _restamp(_flags(h.where(F.col(CURRENT).isin(0, 1)), changes, dkeys, spec), spec, run)
    else:
        closed = closed_rows(h).withColumn(BRANCH, F.lit("carry_closed"))
        restamped = closed.unionByName(_restamp(_flags(current_rows(h), changes, dkeys, spec), spec, run))
    inserts = open_versions(latest, h, dkeys, spec, run, older).withColumn(BRANCH, F.lit("insert"))
    out = restamped.unionByName(inserts)
    return out if with_branch else out.drop(BRANCH)


def merge_summary(merged_with_branch: DataFrame) -> DataFrame:
    """Rows per merge branch, all five branches, zero included."""
    counts = merged_with_branch.groupBy(BRANCH).agg(F.count(F.lit(1)).alias("_n"))
    spark = merged_with_branch.sparkSession
    names = spark.createDataFrame([(b,) for b in BRANCHES], "branch string")
    return names.join(counts, names["branch"] == counts[BRANCH], "left").select(
        names["branch"], F.coalesce(counts["_n"], F.lit(0)).cast("long").alias("n")
    )


def rejection_flags(
    latest: DataFrame, history: DataFrame, dkeys: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Every newest landed row with the three insert rules it fails, as flags.

    ``seen_ts`` joins the distinct (K, token) pairs of history, ``stale_file``
    compares with the latest file time per key, ``deleted_key`` joins D; all
    three sides are pre-aggregated and unique on their join keys.
    """
    key = spec.entity_key
    tokens = (
        history.where(F.col(spec.version).isNotNull())
        .select(*key, spec.version)
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    newest = history.groupBy(*key).agg(F.max(spec.file_dt).alias("_hmax"))
    dels = dkeys.select(*key).withColumn("_del", F.lit(True))
    j = (
        latest.join(tokens, [*key, spec.version], "left")
        .join(newest, key, "left")
        .join(dels, key, "left")
    )
    out = j.select(
        *key,
        spec.file_name,
        spec.version,
        F.coalesce(F.col("_seen"), F.lit(False)).alias("seen_ts"),
        F.coalesce(F.col("_hmax") >= F.col(spec.file_dt), F.lit(False)).alias("stale_file"),
        F.coalesce(F.col("_del"), F.lit(False)).alias("deleted_key"),
    )
    return out


def insert_rejections(
    latest: DataFrame, history: DataFrame, dkeys: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Why newest landed rows did not become versions: the rows that fail a rule, with flags."""
    out = rejection_flags(latest, history, dkeys, spec)
    return out.where(F.col("seen_ts") | F.col("stale_file") | F.col("deleted_key"))


def rejections_per_file(
    latest: DataFrame, history: DataFrame, dkeys: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Per landed file: newest rows, how many fail each insert rule, and how many fail any.

    A file whose newest rows are mostly stale or seen arrived late or was
    landed again.  One aggregation over the flags, partial on the map side.
    """
    f = rejection_flags(latest, history, dkeys, spec)
    rules = ("seen_ts", "stale_file", "deleted_key")
    return f.groupBy(spec.file_name).agg(
        F.count(F.lit(1)).cast("long").alias("n_newest"),
        *[F.count(F.when(F.col(r), 1)).cast("long").alias("n_" + r) for r in rules],
        F.count(F.when(F.col("seen_ts") | F.col("stale_file") | F.col("deleted_key"), 1))
        .cast("long")
        .alias("n_rejected"),
    )


__all__ = [
    "BRANCHES",
    "change_summary",
    "close_versions",
    "closed_rows",
    "current_rows",
    "drop_deleted_keys",
    "drop_seen_versions",
    "drop_stale_files",
    "expire_deleted",
    "expire_updated",
    "flag_current",
    "insert_rejections",
    "insertable",
    "key_equal",
    "merge_history",
    "merge_summary",
    "open_versions",
    "rejection_flags",
    "rejections_per_file",
    "stamp_inserts",
    "unchanged_current",
]
