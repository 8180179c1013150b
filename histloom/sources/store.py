"""Where history, work tables and the load log live.

Plain Spark has no transactional table format, so a :class:`HistoryStore`
keeps, under one root folder on shared storage:

``<table>/commits/<seq>.json``
    One record per published history snapshot.  The newest record names the
    current history.  A record is written under a temporary name and renamed,
    so publishing is one switch: readers see the old or the new history in
    full, never none and never a mix.  Beside each record, a marker
    ``<seq>-<batch tag>.batch`` lets a load find whether its batch was
    published without reading every record.
``<table>/runs/<batch>-<attempt>/``
    The work tables of one load attempt.  The merged history is written here,
    current and closed versions apart, both bucketed on the entity key.  When it
    is published, the current ones become the new snapshot.  The closed ones join
    those of earlier loads, which no later load writes again.
``<table>/landing_ledger/``
    Landed files already loaded (see :class:`~histloom.sources.landing.FileLanding`).
``_load_log/batch_id=<id>/``
    The shared load log, one partition per batch.  Writing a batch replaces
    its partition, so a retried run never doubles its counts.

A snapshot written by a load is stored bucketed (and sorted) on K, so the next
load joins it by key without shuffling it.  History that already exists
elsewhere can be adopted by reference; it is read in place and never copied
or changed.

Only files written by this process in the same run are ever deleted: its work
tables, and its own snapshots once a newer one is readable.  Those of earlier
runs are unregistered and left in place.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histloom.sources import files as fsx
from histloom.sources.landing import FileLanding
from histloom.spec import LOAD_LOG_SCHEMA, HistorySpec, MissingHistoryError, Run

_SEQ_WIDTH = 10
CURRENT = "sys_current_ind"

# Stored history per bucket that the bucket count aims at, and its upper bound.
TARGET_BUCKET_BYTES = 1 << 30
MAX_BUCKETS = 100_000


def _batch_tag(batch_id: str | None) -> str:
    """A short, file-name-safe tag of a batch id."""
    if batch_id is None:
        return "none"
    return hashlib.sha1(batch_id.encode("utf-8")).hexdigest()[:16]


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


class HistoryStore:
    """History snapshots, work tables and the load log under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._made: set[str] = set()
        self._buckets: dict[str, int] = {}
        # Snapshot tables are registered in the session catalog under names
        # unique to this store, so two stores never share a catalog entry.
        self._tag = hashlib.sha1(root.encode("utf-8")).hexdigest()[:10]

    # ----------------------------------------------------------------- layout
    def _table_dir(self, spec: HistorySpec) -> str:
        return fsx.join(self.root, spec.table)

    def _commit_dir(self, spec: HistorySpec) -> str:
        return fsx.join(self._table_dir(spec), "commits")

    @property
    def log_dir(self) -> str:
        return fsx.join(self.root, "_load_log")

    def landing(self, spec: HistorySpec, directory: str, pattern: str = "*.parquet") -> FileLanding:
        """A landing folder whose retired files are recorded in this store."""
        ledger = fsx.join(self._table_dir(spec), "landing_ledger")
        return FileLanding(self.spark, spec, directory, ledger=ledger, pattern=pattern)

    # ---------------------------------------------------------------- commits
    def _commit_names(self, spec: HistorySpec) -> list[str]:
        """Commit record names in sequence order: ``<seq>.json``."""
        return sorted(n for n in fsx.list_names(self.spark, self._commit_dir(spec)) if n.endswith(".json"))

    def _read_commit(self, spec: HistorySpec, name: str) -> dict:
        return json.loads(fsx.read_text(self.spark, fsx.join(self._commit_dir(spec), name)))

    def commits(self, spec: HistorySpec) -> list[dict]:
        """Every commit record, oldest first (one read per record)."""
        return [self._read_commit(spec, n) for n in self._commit_names(spec)]

    def latest_commit(self, spec: HistorySpec) -> dict | None:
        """The newest commit record: one listing and one read, however many loads ran."""
        names = self._commit_names(spec)
        return self._read_commit(spec, names[-1]) if names else None

    def history_exists(self, spec: HistorySpec) -> bool:
        return self.latest_commit(spec) is not None

    def _commit(self, spec: HistorySpec, record: dict) -> dict:
        last = self.latest_commit(spec)
        seq = 0 if last is None else last["seq"] + 1
        record = {**record, "seq": seq, "previous": None if last is None else last["snapshot"]}
        d = self._commit_dir(spec)
        fsx.mkdirs(self.spark, d)
        stem = f"{seq:0{_SEQ_WIDTH}d}"
        # The batch marker comes first and only points at a sequence number; a
        # marker whose record is missing or names another batch means nothing.
        marker = fsx.join(d, f"{stem}-{_batch_tag(record.get('batch_id'))}.batch")
        if not fsx.exists(self.spark, marker):
            fsx.write_text(self.spark, marker, stem)
        fsx.write_text(self.spark, fsx.join(d, f"{stem}.json"), json.dumps(record))
        return record

    def adopt_history(self, spec: HistorySpec, path: str) -> dict:
        """Makes an existing Parquet history the current snapshot, read in place."""
        return self._commit(
            spec,
            {"snapshot": path, "buckets": 0, "batch_id": None, "clock": None, "files": [],
             "schema": spec.history_schema.json()},
        )

    def create_history(self, spec: HistorySpec) -> dict:
        """Creates an empty history for ``spec`` (the load itself never creates one)."""
        empty = self.spark.createDataFrame([], spec.history_schema)
        folder = self.attempt_dir(spec, "create")
        path = fsx.join(folder, "history")
        n = self.bucket_count(spec)
        name = f"{spec.table}_hist_{self._tag}_new"
        self._write_bucketed(empty, name, path, spec.entity_key, n)
        self.spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
        return self._commit(
            spec,
            {"snapshot": path, "buckets": n, "batch_id": None, "clock": None, "files": [],
             "schema": spec.history_schema.json()},
        )

    def published(self, spec: HistorySpec, batch_id: str) -> dict | None:
        """The commit that published ``batch_id``, if any.

        Each commit has a marker named by its sequence number and a tag of its
        batch id, so only records whose marker matches are read.
        """
        tag = f"-{_batch_tag(batch_id)}.batch"
        names = fsx.list_names(self.spark, self._commit_dir(spec))
        records = set(names)
        for name in sorted((n for n in names if n.endswith(tag)), reverse=True):
            record = name[: -len(tag)] + ".json"
            if record in records:
                c = self._read_commit(spec, record)
                if c.get("batch_id") == batch_id:
                    return c
        return None

    # ---------------------------------------------------------------- history
    def bucket_count(self, spec: HistorySpec) -> int:
        """Buckets of the next snapshot, sized from the current one.

        About :data:`TARGET_BUCKET_BYTES` of stored history per bucket, at least
        ``spec.buckets`` and at least ``spark.sql.shuffle.partitions`` (below
        that, Spark would shuffle the bucketed side of a join anyway), at most
        :data:`MAX_BUCKETS`.  The current count is kept while it is within a
        factor of two of that size and not below the floor, so loads stay
        co-located and the history is realigned only when it has grown or
        shrunk a lot.  The result is cached per snapshot, so a load that
        writes and publishes sees one value.
        """
        commit = self.latest_commit(spec)
        snapshot = commit["snapshot"] if commit else ""
        if snapshot not in self._buckets:
            floor = max(spec.buckets, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            size = fsx.total_bytes(self.spark, snapshot) if snapshot else 0
            want = max(floor, min(MAX_BUCKETS, math.ceil(size / TARGET_BUCKET_BYTES)))
            have = int(commit["buckets"]) if commit and commit.get("buckets") else 0
            keep = have >= floor and want / 2 <= have <= want * 2
            self._buckets[snapshot] = have if keep else want
        return self._buckets[snapshot]

    def needs_realign(self, spec: HistorySpec) -> bool:
        """True when the next snapshot's rows must be hash partitioned into buckets first."""
        commit = self.latest_commit(spec)
        return not (commit and commit.get("buckets")) or int(commit["buckets"]) != self.bucket_count(spec)

    def _snapshot_table(self, spec: HistorySpec, commit: dict) -> str:
        return f"{spec.table}_hist_{self._tag}_s{commit['seq']}"

    def read_history(self, spec: HistorySpec) -> DataFrame:
        """The current history; raises :class:`MissingHistoryError` if there is none."""
        commit = self.latest_commit(spec)
        if commit is None:
            raise MissingHistoryError(f"The table {spec.table}_hist does not exist.")
        recent, older = self._parts(spec, commit)
        df = recent if older is None else recent.unionByName(older)
        df.createOrReplaceTempView(f"{spec.table}_hist")
        return df

    def read_parts(self, spec: HistorySpec) -> tuple[DataFrame, DataFrame | None]:
        """The history as the part that a load rewrites and the closed versions it leaves alone, if any."""
        return self._parts(spec, self.latest_commit(spec))

    def _parts(self, spec: HistorySpec, commit: dict) -> tuple[DataFrame, DataFrame | None]:
        schema = T.StructType.fromJson(json.loads(commit["schema"]))
        apart = T.StructType([f for f in schema if f.name != CURRENT])
        stored = apart if commit.get("apart") else schema

        def whole(df: DataFrame, current: int) -> DataFrame:
            return df.withColumn(CURRENT, F.lit(current)) if commit.get("apart") else df

        if commit["buckets"]:
            name = self._snapshot_table(spec, commit)
            if not self.spark.catalog.tableExists(name):
                self._register_bucketed(name, commit["snapshot"], stored, spec.entity_key, commit["buckets"])
            recent = self.spark.read.table(name)
        else:
            recent = self.spark.read.schema(stored).parquet(commit["snapshot"])
        recent = whole(recent, 1).select(*spec.history_columns)
        if not commit.get("closed"):
            return recent, None
        older = self.spark.read.schema(apart).parquet(*commit["closed"])
        return recent, whole(older, 0).select(*spec.history_columns)

    def is_colocated(self, spec: HistorySpec) -> bool:
        """True when the current snapshot is bucketed on K."""
        commit = self.latest_commit(spec)
        return bool(commit and commit["buckets"])

    def _register_bucketed(self, name: str, path: str, schema: T.StructType, key: list[str], n: int) -> None:
        keys = ", ".join(_ident(k) for k in key)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_ident(name)} ({_ddl(schema)}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {n} BUCKETS LOCATION '{path}'"
        )

    def _write_bucketed(
        self, df: DataFrame, name: str, path: str, key: list[str], n: int, apart: tuple[str, ...] = ()
    ) -> DataFrame:
        self.spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
        (
            df.write.mode("overwrite")
            .format("parquet")
            .partitionBy(*apart)
            .bucketBy(n, *key)
            .sortBy(*key)
            .option("path", path)
            .saveAsTable(name)
        )
        self._made.add(path)
        return self.spark.read.table(name)

    def write_history_work(self, spec: HistorySpec, merged: DataFrame, folder: str, realign: bool) -> DataFrame:
        """Writes N as the history work table, bucketed on K, and reads it back.

        Current and closed versions go to folders of their own.

        With ``realign`` every row is hash partitioned into the bucket layout
        first (the first load of an adopted history); otherwise rows already
        arrive bucket by bucket from the bucketed scan and only the caller's
        inserts need moving.
        """
        n = self.bucket_count(spec)
        rows = merged.repartition(n, *spec.entity_key) if realign else merged
        path = fsx.join(folder, "history")
        written = self._write_bucketed(rows, spec.work_table("history"), path, spec.entity_key, n, apart=(CURRENT,))
        return written.select(*spec.history_columns)

    def publish(self, spec: HistorySpec, folder: str, run: Run, files: list[str], keep_closed: bool = False) -> dict:
        """Switches the current history to the work table in ``folder``.

        With ``keep_closed`` the closed versions of earlier loads stay part of the
        history; the work table then holds only those this run closed.  The old
        snapshot is removed after the switch if this store object wrote it.
        """
        old = self.latest_commit(spec)
        current, closed = (fsx.join(folder, "history", f"{CURRENT}={flag}") for flag in (1, 0))
        fsx.mkdirs(self.spark, current)  # missing if no version is current
        self._made.add(current)
        earlier = old.get("closed", []) if old and keep_closed else []
        record = self._commit(
            spec,
            {
                "snapshot": current,
                "closed": [*earlier, *([closed] if fsx.exists(self.spark, closed) else [])],
                "apart": True,
                "buckets": self.bucket_count(spec),
                "batch_id": run.batch_id,
                "clock": run.clock,
                "files": files,
                "schema": spec.history_schema.json(),
            },
        )
        if old is not None:
            self.spark.sql(f"DROP TABLE IF EXISTS {_ident(self._snapshot_table(spec, old))}")
        self.read_history(spec)
        if old is not None and old["snapshot"] in self._made and old["snapshot"] != record["snapshot"]:
            fsx.delete_own(self.spark, old["snapshot"])
        return record

    # ------------------------------------------------------------ work tables
    def attempt_dir(self, spec: HistorySpec, batch_id: str) -> str:
        """A fresh folder for one load attempt's work tables."""
        d = fsx.join(self._table_dir(spec), "runs", f"{batch_id}-{uuid.uuid4().hex[:8]}")
        self._made.add(d)
        return d

    def stage(self, df: DataFrame, name: str, folder: str) -> DataFrame:
        """Materialises ``df`` as work table ``name`` (replacing a leftover) and reads it back."""
        path = fsx.join(folder, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
        self._made.add(path)
        return self.spark.read.table(name)

    def write_bucketed(self, df: DataFrame, name: str, folder: str, key: list[str], n: int) -> DataFrame:
        """Writes ``df`` as table ``name`` bucketed and sorted on ``key``, and reads it back."""
        return self._write_bucketed(df, name, fsx.join(folder, name), key, n)

    def drop_work_tables(self, spec: HistorySpec) -> list[tuple[str, bool]]:
        """Unregisters the four work tables; deletes their files only if this run wrote them.

        The history work table's files are never deleted: once published they
        are the current snapshot.  Returns each name with whether it still
        exists afterwards.
        """
        out = []
        for name in spec.work_tables:
            if self.spark.catalog.tableExists(name):
                location = self._location(name)
                self.spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
                own = location and location in self._made_qualified()
                if own and name != spec.work_table("history"):
                    fsx.delete_own(self.spark, location)
            out.append((name, bool(self.spark.catalog.tableExists(name))))
        return out

    def _location(self, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        return None

    def _made_qualified(self) -> set[str]:
        return {fsx.qualify(self.spark, p) for p in self._made} | set(self._made)

    # ---------------------------------------------------------------- the log
    def adopt_log(self, path: str) -> None:
        """Adds an existing log (read in place) in front of this store's batches."""
        marker = fsx.join(self.root, "_load_log_base.json")
        if not fsx.exists(self.spark, marker):
            fsx.mkdirs(self.spark, self.root)
            fsx.write_text(self.spark, marker, json.dumps({"path": path}))

    def _log_base(self) -> str | None:
        marker = fsx.join(self.root, "_load_log_base.json")
        if fsx.exists(self.spark, marker):
            return json.loads(fsx.read_text(self.spark, marker))["path"]
        return None

    def write_log(self, rows: DataFrame) -> None:
        """Writes a batch's log rows, replacing any rows the same batch wrote before."""
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.log_dir)
        )

    def write_quarantine(self, spec: HistorySpec, rows: DataFrame, batch_id: str) -> None:
        """Writes a batch's rejected landed rows, replacing any that the same batch wrote before."""
        (
            rows.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(fsx.join(self._table_dir(spec), "quarantine"))
        )

    def read_quarantine(self, spec: HistorySpec) -> DataFrame:
        """Every rejected landed row with its ``reason`` and ``batch_id``."""
        schema = T.StructType([*spec.landing_schema, T.StructField("reason", T.StringType()), T.StructField("batch_id", T.StringType())])
        path = fsx.join(self._table_dir(spec), "quarantine")
        if not fsx.list_names(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_log(self) -> DataFrame:
        """The whole load log: the adopted rows, then every batch written here."""
        cols = LOAD_LOG_SCHEMA.fieldNames()
        parts = []
        base = self._log_base()
        if base:
            parts.append(self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(base).select(*cols))
        if fsx.list_names(self.spark, self.log_dir):
            parts.append(
                self.spark.read.schema(LOAD_LOG_SCHEMA)
                .option("basePath", self.log_dir)
                .parquet(self.log_dir)
                .select(*cols)
            )
        if not parts:
            return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def logged_batches(self) -> DataFrame:
        return self.read_log().select("batch_id").distinct()


def count_rows(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])
