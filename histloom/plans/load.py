"""The load job: one batch of landed rows into the history of one table.

Steps, in order:

1. require the history (never create it) and skip a batch already published;
2. unregister leftover work tables of an earlier attempt;
3. read landing; stop with nothing applied or logged if it is empty;
4. stage the newest landed row per key;
5. stage the distinct deleted keys of both feeds;
6. merge, and write current and newly closed versions bucketed on K (read back for
   the checks); versions that earlier loads closed are not written again;
7. count the landed rows per file and label, and write them to the load log
   (replacing this batch's rows if a retry wrote them before);
8. fail on keys with more than one current version;
9. fail on files whose landed rows differ from their logged rows;
10. publish the new history in one switch;
11. retire the landed files that were read;
12. drop the work tables.

Every check reads what was written, so it sees exactly what is published.  A
failed run leaves history and landing as they were; its log rows stay.
Running the job again with the same batch id after a stop at any step ends in
the state of one uninterrupted run.

Shuffle budget: landing is never shuffled whole.  The newest row per key is a
partial top-1, the change summary a partial top-2 over (K, token) maxima and
the counts are partial aggregations.  History is joined to per-key tables
only; once stored bucketed, it is not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histloom.operators import audit, deletes, landing, merge
from histloom.operators.merge import BRANCH
from histloom.sources.landing import FileLanding
from histloom.sources.store import HistoryStore
from histloom.spec import CountMismatchError, DuplicateKeyError, HistorySpec, Run


@dataclass(frozen=True)
class DeleteSources:
    """The two delete feeds and the table-id lookup.

    Both feeds name a deleted row by one key column.  A table whose key has
    more columns is loaded with ``DeleteSources()`` (no feeds), which deletes
    nothing; giving feeds for such a table is an error, not a silent no-op.
    """

    feed: DataFrame | None = None
    lookup: DataFrame | None = None
    sync_log: DataFrame | None = None
    columns: deletes.DeleteFeedColumns = deletes.FEED

    def collect(self, spec: HistorySpec) -> DataFrame:
        if self.feed is None and self.sync_log is None:
            spark = SparkSession.getActiveSession()
            fields = [f for f in spec.payload if f.name in spec.key]
            schema = T.StructType([*fields, T.StructField(spec.environment, T.StringType())])
            return spark.createDataFrame([], schema).select(*spec.key, spec.environment)
        if self.feed is None or self.lookup is None or self.sync_log is None:
            raise ValueError("give the id-coded feed, its lookup and the sync log together, or none")
        return deletes.collect_deletes(self.feed, self.lookup, self.sync_log, spec, self.columns)


@dataclass
class LoadResult:
    batch_id: str
    status: str  # "published", "empty" or "already published"
    landed_rows: int = 0
    files: list[str] = field(default_factory=list)


STEPS = ("started", "staged", "merged", "logged", "checked", "published", "cleared", "done")


def _limit_text(rows, cols) -> str:
    return ", ".join("(" + ", ".join(str(r[c]) for c in cols) + ")" for r in rows)


def load_history(
    spark: SparkSession,
    store: HistoryStore,
    spec: HistorySpec,
    source: FileLanding | DataFrame,
    feeds: DeleteSources,
    run: Run,
    on_step: Callable[[str], None] | None = None,
) -> LoadResult:
    """Loads one batch into ``spec``'s history in ``store``.

    ``source`` is a :class:`FileLanding` (its files are retired after a
    publish) or a DataFrame of landed rows (the caller owns it).  ``on_step``
    is called with each step name in :data:`STEPS` as the job passes it.
    """
    step = on_step or (lambda _name: None)
    sc = spark.sparkContext
    sc.setJobGroup(f"load {spec.table} {run.batch_id}", f"history load of {spec.table}", True)

    def label(what: str) -> None:
        sc.setJobDescription(f"{spec.table} {run.batch_id}: {what}")

    label("read history")
    store.read_history(spec)
    step("started")

    done = store.published(spec, run.batch_id)
    if done is not None:
        if isinstance(source, FileLanding):
            source.retire(done["files"], run.batch_id)
        store.drop_work_tables(spec)
        return LoadResult(run.batch_id, "already published", files=done["files"])

    store.drop_work_tables(spec)
    if isinstance(source, FileLanding):
        files = source.pending_files()
        rows = source.read(files)
    else:
        files, rows = [], source.select(*spec.landing_columns)

    if landing.is_empty(rows):
        return LoadResult(run.batch_id, "empty", files=files)

    folder = store.attempt_dir(spec, run.batch_id)
    label("stage newest landed row per key")
    # stored by key as the history is, so that neither moves again to be matched
    buckets = store.bucket_count(spec)
    newest = landing.latest_per_key(rows, spec)
    latest = store.write_bucketed(newest, spec.work_table("ranked"), folder, spec.entity_key, buckets)
    label("stage deleted keys")
    dkeys = store.stage(deletes.deleted_keys(feeds.collect(spec), spec), spec.work_table("deletes"), folder)
    step("staged")

    # closed versions of earlier loads are compared with, but neither moved nor written again
    recent, older = store.read_parts(spec)
    if store.needs_realign(spec):
        recent = recent.repartition(buckets, *spec.entity_key)
    changes = merge.change_summary(rows, spec)
    merged = merge.merge_history(recent, latest, changes, dkeys, spec, run, colocated=True, with_branch=True, older=older)
    # Both parts arrive by key, so Spark leaves this out unless a small part was read otherwise.
    inserted = F.col(BRANCH) == "insert"
    inserts = merged.where(inserted).repartition(buckets, *spec.entity_key)
    merged = merged.where(~inserted).unionByName(inserts)
    label("merge and write next history")
    nxt = store.write_history_work(spec, merged.drop(BRANCH), folder, realign=False)
    step("merged")

    label("count and log landed rows")
    flags = audit.current_version_flags(nxt, spec, run)
    counts = audit.load_counts_from_batch(rows, latest, flags, dkeys, spec)
    counts = store.stage(counts, spec.work_table("counts"), folder)
    store.write_log(audit.log_rows(counts, run))
    step("logged")

    label("check duplicate current keys")
    dups = audit.duplicate_current_keys(nxt, spec).limit(5).collect()
    if dups:
        raise DuplicateKeyError(
            f"{spec.work_table('history')} has keys with more than one current version: "
            + _limit_text(dups, [*spec.entity_key, "n_current"])
        )
    logged = audit.logged_per_file(store.read_log(), run.batch_id)
    label("reconcile landed and logged rows")
    bad = audit.reconcile_counts(landing.landed_per_file(rows, spec), logged).limit(5).collect()
    if bad:
        raise CountMismatchError(
            f"landed and logged rows of {spec.table} differ for files: "
            + _limit_text(bad, ["sys_file_name", "total_rows"])
        )
    step("checked")

    label("publish")
    store.publish(spec, folder, run, files, keep_closed=True)
    step("published")
    if isinstance(source, FileLanding):
        source.retire(files, run.batch_id)
    step("cleared")
    store.drop_work_tables(spec)
    step("done")
    sc.setJobDescription(None)
    return LoadResult(run.batch_id, "published", files=files)
