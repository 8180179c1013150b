"""One run over many tables, none of which can stop the others."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.functions.stamps import run_clock
from histloom.plans.load import DeleteSources, load_history
from histloom.sources.landing import FileLanding
from histloom.sources.store import HistoryStore
from histloom.spec import (
    DELETE_LABEL,
    INSERT_LABEL,
    UPDATE_LABEL,
    CountMismatchError,
    DuplicateKeyError,
    HistorySpec,
    MissingHistoryError,
    Run,
    SchemaMismatchError,
)

#: How a load that failed is reported.
FAILURES = {
    MissingHistoryError: "missing history",
    DuplicateKeyError: "duplicate keys",
    CountMismatchError: "count mismatch",
    SchemaMismatchError: "schema mismatch",
}
OUTCOMES = {"empty": "no rows", "published": "loaded", "already published": "loaded"}


def load_tables(
    spark: SparkSession,
    store: HistoryStore,
    loads: Iterable[tuple[HistorySpec, FileLanding, DeleteSources]],
    run: Run,
) -> DataFrame:
    """Loads each table in turn, with a batch and pipeline run of its own under ``run``'s parent.

    Returns a row per table: ``outcome``, ``landed_rows`` before the load, and the
    versions that it ``opened``, ``updated`` and ``deleted``.  A table that fails keeps
    its history and landing; only errors of the load itself are caught.
    """
    report = []
    for spec, source, feeds in loads:
        own = Run(
            batch_id=f"{run.batch_id}-{spec.table}",
            clock=run.clock,
            pipeline_run_id=run.pipeline_run_id and f"{run.pipeline_run_id}-{spec.table}",
            parent_pipeline_run_id=run.parent_pipeline_run_id,
            close_gap_micros=run.close_gap_micros,
        )
        landed, changed = None, (0, 0, 0)
        try:
            landed = source.row_count()
            outcome = OUTCOMES[load_history(spark, store, spec, source, feeds, own).status]
        except tuple(FAILURES) as error:
            outcome = FAILURES[type(error)]
        if outcome == "loaded":
            stamped = store.read_history(spec).where(F.col("sys_updated_dt") == run_clock(own))
            changed = tuple(stamped.agg(*(F.count_if(F.col("sys_updated_by") == label) for label in (INSERT_LABEL, UPDATE_LABEL, DELETE_LABEL))).first())
        report.append((spec.table, outcome, landed, *changed))
    return spark.createDataFrame(report, "table_name string, outcome string, landed_rows long, opened long, updated long, deleted long")
