"""A load that sets broken landed rows aside instead of failing.

A landed row is broken if its key, environment, version token or file time is
NULL.  All rows of a key are broken if the load would leave that key with more
than one current version, or its newest row without an audit label: either would
fail the whole load.  Such keys are found before the load, by merging the landed
keys alone.

Broken rows go to the table's quarantine with the reason.  The rest is loaded as
usual, both checks included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.operators import audit, deletes, landing, merge
from histloom.operators.hot_keys import join_by_key
from histloom.plans.load import DeleteSources, LoadResult, load_history
from histloom.sources.landing import FileLanding
from histloom.sources.store import HistoryStore
from histloom.spec import HistorySpec, Run

REASON = "reason"
TWO_CURRENT = "more than one current version"
NO_LABEL = "no audit label"


def null_reason(spec: HistorySpec) -> Column:
    """Which column that a load needs is NULL; NULL if none is."""
    needed = [*((k, landing.LANDING_PROBLEMS[0]) for k in spec.key), *zip((spec.environment, spec.version, spec.file_dt), landing.LANDING_PROBLEMS[1:])]
    return F.coalesce(*(F.when(F.col(c).isNull(), text) for c, text in needed))


def failing_keys(rows: DataFrame, history: DataFrame, dkeys: DataFrame, spec: HistorySpec, run: Run) -> DataFrame:
    """Keys of ``rows`` whose load would fail a check, each once with its ``reason``.

    ``rows`` have no NULL in a column that a load needs.  Only the versions of
    landed keys are merged.
    """
    key = spec.entity_key
    latest = landing.latest_per_key(rows, spec)
    stored = history.join(latest.select(*key), key, "left_semi")
    merged = merge.merge_history(stored, latest, merge.change_summary(rows, spec), dkeys, spec, run)
    flags = audit.current_version_flags(merged, spec, run)
    twice = flags.where("n_current > 1").select(*key, F.lit(TWO_CURRENT).alias(REASON))
    unlabelled = audit.unlabelled_rows(latest, flags, dkeys, spec).select(*key, F.lit(NO_LABEL).alias(REASON))
    return twice.unionByName(unlabelled)


def load_good_rows(
    spark: SparkSession, store: HistoryStore, spec: HistorySpec, source: FileLanding, feeds: DeleteSources, run: Run
) -> LoadResult:
    """Loads the rows of ``source`` that can be loaded and sets the others aside.

    The quarantine is written before the load, so no landed row is lost if the job
    stops.  Running it again with the same batch id replaces those rows.  Files are
    retired after the load, also if all their rows were set aside.
    """
    files = source.pending_files()
    if store.published(spec, run.batch_id) is not None:
        source.retire(files, run.batch_id)
        return LoadResult(run.batch_id, "already published", files=files)
    rows = source.read(files)
    if landing.is_empty(rows):
        return LoadResult(run.batch_id, "empty", files=files)

    whole = rows.where(null_reason(spec).isNull())
    dkeys = deletes.deleted_keys(feeds.collect(spec), spec)
    failing = failing_keys(whole, store.read_history(spec), dkeys, spec, run)
    failing = store.stage(failing, f"{spec.table}_failing_work", store.attempt_dir(spec, run.batch_id))
    broken = rows.withColumn(REASON, null_reason(spec)).where(F.col(REASON).isNotNull())
    broken = broken.unionByName(join_by_key(whole, failing, spec.entity_key, "left").where(F.col(REASON).isNotNull()).select(*broken.columns))
    store.write_quarantine(spec, broken, run.batch_id)

    good = join_by_key(whole, failing.select(*spec.entity_key), spec.entity_key, "left_anti")
    result = load_history(spark, store, spec, good.select(*rows.columns), feeds, run)
    source.retire(files, run.batch_id)
    return LoadResult(run.batch_id, result.status, files=files)
