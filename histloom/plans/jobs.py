"""Load jobs over a ``fin_core`` data folder.

Each job takes ``(spark, data_dir)``, sets up a fresh :class:`HistoryStore`
under the cluster's shared checkpoint folder, adopts the folder's history and
load log in place (they are read, never changed), treats the folder's
``<table>_incr.parquet`` as the landed file, runs the load and returns what
it reads back afterwards.  The input folder is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histloom.operators import audit, deletes, landing, merge
from histloom.plans import fin_core as fc
from histloom.plans.backfill import load_daily
from histloom.plans.load import load_history as run_load
from histloom.plans.nightly import load_tables
from histloom.plans.quarantine import load_good_rows
from histloom.sources import files as fsx
from histloom.sources.landing import FileLanding
from histloom.sources.store import HistoryStore
from histloom.spec import CountMismatchError, DuplicateKeyError, HistorySpec, LoadError, Run
from histloom.streaming import loader as streams

ACCOUNT, CONTACT, RUN = fc.ACCOUNT, fc.CONTACT, fc.EXAMPLE_RUN


class LoadInterrupted(Exception):
    """Raised by a drill to stop a load at a chosen step, as a crash would."""


def open_store(spark: SparkSession, data_dir: str, name: str, *specs: HistorySpec, adopt: bool = True) -> HistoryStore:
    """A fresh store that adopts the folder's histories and load log in place."""
    store = HistoryStore(spark, fsx.scratch_root(spark, name))
    store.adopt_log(fc.path(data_dir, "load_log"))
    if adopt:
        for spec in specs:
            store.adopt_history(spec, fc.history_path(data_dir, spec))
    return store


def landed_file(store: HistoryStore, data_dir: str, spec: HistorySpec) -> FileLanding:
    return store.landing(spec, data_dir, f"{spec.table}_incr.parquet")


def load_once(spark: SparkSession, data_dir: str, spec: HistorySpec, name: str, expected: tuple[type[LoadError], ...] = ()):
    """Adopt, load one batch and return (store, landing, result or one of the ``expected`` errors)."""
    store = open_store(spark, data_dir, name, spec)
    src = landed_file(store, data_dir, spec)
    try:
        result = run_load(spark, store, spec, src, fc.feeds(spark, data_dir), RUN)
    except expected as err:
        return store, src, err
    return store, src, result


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load of all landed account files; the account history read back after it."""
    store, _, _outcome = load_once(spark, data_dir, ACCOUNT, "load_history")
    return store.read_history(ACCOUNT)


def load_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same load driven by the contact description; the contact history afterwards.

    On this data the contact merge leaves keys with two current versions, so
    the load fails its duplicate check after logging and history stays as it
    was; the failure is part of the result, not an error of the job.
    """
    store, _, _outcome = load_once(spark, data_dir, CONTACT, "load_any_table", expected=(DuplicateKeyError,))
    return store.read_history(CONTACT)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First account load into an empty history."""
    store = open_store(spark, data_dir, "initial_load", ACCOUNT, adopt=False)
    store.create_history(ACCOUNT)
    run_load(spark, store, ACCOUNT, landed_file(store, data_dir, ACCOUNT), fc.feeds(spark, data_dir), RUN)
    return store.read_history(ACCOUNT)


def load_history_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account rows loaded as one run per file date, oldest first."""
    store = open_store(spark, data_dir, "load_history_batches", ACCOUNT)
    src = landed_file(store, data_dir, ACCOUNT)
    try:
        load_daily(spark, store, ACCOUNT, src, fc.feeds(spark, data_dir), RUN)
    except (DuplicateKeyError, CountMismatchError):
        pass  # the days before stay loaded
    return store.read_history(ACCOUNT)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact history after a load that sets broken landed rows aside."""
    store = open_store(spark, data_dir, "load_with_quarantine", CONTACT)
    try:
        load_good_rows(spark, store, CONTACT, landed_file(store, data_dir, CONTACT), fc.feeds(spark, data_dir), RUN)
    except (DuplicateKeyError, CountMismatchError):
        pass  # the stored history itself is faulty and stays as it was
    return store.read_history(CONTACT)


def load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nightly run over both tables; how each one's load ended and what it changed."""
    store = open_store(spark, data_dir, "load_all_tables", ACCOUNT, CONTACT)
    loads = [(spec, landed_file(store, data_dir, spec), fc.feeds(spark, data_dir)) for spec in (ACCOUNT, CONTACT)]
    return load_tables(spark, store, loads, RUN)


def restart_drill(
    spark: SparkSession, data_dir: str, spec: HistorySpec, stops: tuple[str, ...], name: str
) -> HistoryStore:
    """Runs a load that is stopped at each step in ``stops`` in turn, then to the end."""
    store = open_store(spark, data_dir, name, spec)
    feeds = fc.feeds(spark, data_dir)
    pending = list(stops)

    def stop_at(step: str) -> None:
        if pending and step == pending[0]:
            pending.pop(0)
            raise LoadInterrupted(step)

    while True:
        try:
            run_load(spark, store, spec, landed_file(store, data_dir, spec), feeds, RUN, on_step=stop_at)
            return store
        except LoadInterrupted:
            continue


# Every step a load can stop after, before it is done.
RESTART_STOPS = ("started", "staged", "merged", "logged", "checked", "published", "cleared")


def load_history_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """An account load stopped after each of its steps in turn, then finished."""
    return restart_drill(spark, data_dir, ACCOUNT, RESTART_STOPS, "load_history_restart").read_history(ACCOUNT)


def _merge_into_work(spark: SparkSession, data_dir: str, store: HistoryStore, spec: HistorySpec):
    rows = fc.landing(spark, data_dir, spec)
    dkeys = deletes.deleted_keys(fc.feeds(spark, data_dir).collect(spec), spec)
    latest = landing.latest_per_key(rows, spec)
    merged = merge.merge_history(
        store.read_history(spec), latest, merge.change_summary(rows, spec), dkeys, spec, RUN
    )
    folder = store.attempt_dir(spec, RUN.batch_id)
    return folder, store.write_history_work(spec, merged, folder, realign=True)


def publish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged account history published in one switch and read back."""
    store = open_store(spark, data_dir, "publish_history", ACCOUNT)
    folder, _ = _merge_into_work(spark, data_dir, store, ACCOUNT)
    store.publish(ACCOUNT, folder, RUN, [])
    store.drop_work_tables(ACCOUNT)
    return store.read_history(ACCOUNT)


def write_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged account history stored bucketed on its key, read back."""
    store = open_store(spark, data_dir, "write_bucketed", ACCOUNT)
    _, written = _merge_into_work(spark, data_dir, store, ACCOUNT)
    return written


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked account landing written as work table account_incr_work and read back."""
    store = open_store(spark, data_dir, "stage_table", ACCOUNT)
    ranked = landing.rank_landing(fc.landing(spark, data_dir, ACCOUNT), ACCOUNT)
    folder = store.attempt_dir(ACCOUNT, RUN.batch_id)
    return store.stage(ranked, ACCOUNT.work_table("ranked"), folder)


def append_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared load log after appending this run's account counts."""
    store = open_store(spark, data_dir, "append_load_log", ACCOUNT)
    rows = fc.landing(spark, data_dir, ACCOUNT)
    dkeys = deletes.deleted_keys(fc.feeds(spark, data_dir).collect(ACCOUNT), ACCOUNT)
    latest = landing.latest_per_key(rows, ACCOUNT)
    merged = merge.merge_history(
        store.read_history(ACCOUNT), latest, merge.change_summary(rows, ACCOUNT), dkeys, ACCOUNT, RUN
    )
    flags = audit.current_version_flags(merged, ACCOUNT, RUN)
    counts = audit.load_counts_from_batch(rows, latest, flags, dkeys, ACCOUNT)
    store.write_log(audit.log_rows(counts, RUN))
    return store.read_log()


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account history through the store, which fails if it does not exist."""
    store = open_store(spark, data_dir, "read_history", ACCOUNT)
    return store.read_history(ACCOUNT)


def clear_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account rows before and after a load that published."""
    store = open_store(spark, data_dir, "clear_landing", ACCOUNT)
    src = landed_file(store, data_dir, ACCOUNT)
    before = src.row_count()
    run_load(spark, store, ACCOUNT, src, fc.feeds(spark, data_dir), RUN)
    after = src.row_count()
    return spark.createDataFrame([(before, after)], "rows_before bigint, rows_after bigint")


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, data_dir: str, store: HistoryStore, checkpoint: str, on_step=None):
    q = streams.load_history_stream(
        spark,
        store,
        ACCOUNT,
        data_dir,
        fc.feeds(spark, data_dir),
        checkpoint,
        streams.epoch_runs(RUN),
        pattern=f"{ACCOUNT.table}_incr.parquet",
        on_step=on_step,
    )
    q.awaitTermination()


def load_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account files loaded as a file stream, each micro-batch one run."""
    store = open_store(spark, data_dir, "load_history_stream", ACCOUNT)
    _stream(spark, data_dir, store, fsx.join(store.root, "_checkpoint"))
    return store.read_history(ACCOUNT)


def load_history_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account file stream stopped inside a micro-batch, then restarted from its checkpoint."""
    store = open_store(spark, data_dir, "load_history_stream_restart", ACCOUNT)
    checkpoint = fsx.join(store.root, "_checkpoint")
    stops = ["logged"]

    def stop_at(step: str) -> None:
        if stops and step == stops[0]:
            stops.pop(0)
            raise LoadInterrupted(step)

    try:
        _stream(spark, data_dir, store, checkpoint, on_step=stop_at)
    except Exception as err:
        if "LoadInterrupted" not in str(err) and not isinstance(err, LoadInterrupted):
            raise
    _stream(spark, data_dir, store, checkpoint)
    return store.read_history(ACCOUNT)


def stream_landed_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running landed-row counts per account file, kept by a streaming aggregation."""
    root = fsx.scratch_root(spark, "stream_landed_per_file")
    q = streams.landed_per_file_stream(
        spark,
        ACCOUNT,
        data_dir,
        fsx.join(root, "_checkpoint"),
        fsx.join(root, "counts"),
        pattern=f"{ACCOUNT.table}_incr.parquet",
    )
    q.awaitTermination()
    return streams.running_counts(spark, fsx.join(root, "counts"), ACCOUNT.file_name)


LOAD_ANY_TABLE_SQL = "SELECT * FROM contact_hist"
READ_HISTORY_SQL = "SELECT * FROM account_hist"


CLEAR_LANDING_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS rows_before, CAST(0 AS BIGINT) AS rows_after FROM account_incr"
)
STREAM_LANDED_PER_FILE_SQL = (
    "SELECT sys_file_name, CAST(count(*) AS BIGINT) AS total_rows FROM account_incr GROUP BY sys_file_name"
)
