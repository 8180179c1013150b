"""Reading landed extract files.

Landed files are read with the table's declared schema, never an inferred
one.  Spark would quietly return NULLs for a column a file lacks, so before
reading, the footers of all listed files are checked in a distributed job
(one task per file batch, Arrow reads only the footer), and a file that lacks
a declared column or stores another type fails the read.

:class:`FileLanding` is a landing folder plus a ledger of retired files.  A
load lists the folder once, reads exactly those files and, after it publishes,
records them as retired.  Files that land while a load runs are not in its
list, so they stay for the next load.  Files are never deleted: the folder
belongs to whoever lands the extracts.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histloom.sources import files as fsx
from histloom.spec import HistorySpec, SchemaMismatchError


#: Marks a file in a store that only Spark's own readers reach.
UNREACHED = "unreached"


def _footer_problems(declared: dict[str, str]):
    """The task body of the footer check; self-contained, so executors need only pyarrow."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def spark_type(t) -> str:
            simple = [
                (pa.types.is_int64, "bigint"),
                (pa.types.is_int32, "int"),
                (pa.types.is_int16, "smallint"),
                (pa.types.is_int8, "tinyint"),
                (pa.types.is_string, "string"),
                (pa.types.is_large_string, "string"),
                (pa.types.is_boolean, "boolean"),
                (pa.types.is_float64, "double"),
                (pa.types.is_float32, "float"),
                (pa.types.is_date32, "date"),
                (pa.types.is_binary, "binary"),
            ]
            for test, name in simple:
                if test(t):
                    return name
            if pa.types.is_decimal(t):
                return f"decimal({t.precision},{t.scale})"
            if pa.types.is_timestamp(t):
                return "timestamp" if t.tz else "timestamp_ntz"
            return str(t)

        for batch in batches:
            rows = []
            for path in batch["path"]:
                try:
                    if path.startswith("file:"):
                        fs, inner = pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
                    else:
                        fs, inner = pafs.FileSystem.from_uri(path)
                except (pa.ArrowInvalid, OSError):
                    rows.append((path, "", UNREACHED))
                    continue
                stored = pq.read_schema(fs.open_input_file(inner))
                types = {f.name: spark_type(f.type) for f in stored}
                for name, want in declared.items():
                    got = types.get(name)
                    if got != want:
                        rows.append((path, name, f"stored as {got}, declared {want}" if got else "missing"))
                        break
            yield pandas.DataFrame(rows, columns=["path", "column", "problem"])

    return check


def _schema_problem(spark: SparkSession, path: str, declared: dict[str, str]) -> tuple[str, str, str] | None:
    """The footer check of one file by Spark's own reader."""
    stored = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema}
    for name, want in declared.items():
        if stored.get(name) != want:
            return path, name, f"stored as {stored[name]}, declared {want}" if name in stored else "missing"
    return None


def check_footers(spark: SparkSession, paths: list[str], schema: T.StructType) -> None:
    """Raises :class:`SchemaMismatchError` if a file lacks or retypes a declared column.

    One job checks all files.  Files in a store that only Spark's readers open are
    then checked by small jobs that run at the same time.
    """
    if not paths:
        return
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    listing = listing.repartition(max(1, min(len(paths) // 64 + 1, spark.sparkContext.defaultParallelism)))
    # at most one row for each listed file
    bad = [tuple(r) for r in listing.mapInPandas(_footer_problems(declared), "path string, column string, problem string").collect()]
    found = [r for r in bad if r[2] != UNREACHED]
    if not found and bad:
        with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
            found = [r for r in pool.map(lambda row: _schema_problem(spark, row[0], declared), bad) if r]
    if found:
        detail = "; ".join(f"{path}: {column} {problem}" for path, column, problem in found[:20])
        raise SchemaMismatchError(f"landed files do not match the declared schema: {detail}")


def read_landing(spark: SparkSession, spec: HistorySpec, paths: list[str]) -> DataFrame:
    """Every landed row of ``paths``, with the declared landing schema and column order."""
    schema = spec.landing_schema
    if not paths:
        return spark.createDataFrame([], schema)
    if len(paths) == 1:
        paths = [f.path for f in fsx.list_files(spark, paths[0])] or paths  # a folder of part files
    check_footers(spark, paths, schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def _plain_path(path: str) -> str:
    """A file's path however Spark or the file system writes it."""
    scheme, colon, rest = path.partition(":")
    return f"{scheme}:{unquote(rest).replace('///', '/', 1)}" if colon else unquote(path)


class FileLanding:
    """A landing folder of extract files with a ledger of the files already loaded."""

    def __init__(
        self,
        spark: SparkSession,
        spec: HistorySpec,
        directory: str,
        ledger: str,
        pattern: str = "*.parquet",
    ) -> None:
        """``ledger`` is a folder the loader owns; the landing folder is only read."""
        self.spark = spark
        self.spec = spec
        self.directory = directory
        self.pattern = pattern
        self.ledger = ledger

    def retired_files(self) -> DataFrame:
        """Paths recorded as loaded, one row per path and batch, read by Spark from the ledger."""
        schema = "batch_id string, files array<string>"
        if not fsx.list_names(self.spark, self.ledger):
            return self.spark.createDataFrame([], "path string")
        records = self.spark.read.schema(schema).json(fsx.join(self.ledger, "*.json"))
        return records.select(F.explode("files").alias("path"))

    def pending_files(self) -> list[str]:
        """Landed files not yet retired, oldest first.

        The folder listing is on the driver anyway; the ledger, which grows with
        every load, is matched against it in a Spark anti join, so only the
        pending part of the listing comes back.
        """
        listing = fsx.list_files(self.spark, self.directory, self.pattern)
        if not listing or not fsx.list_names(self.spark, self.ledger):
            return [f.path for f in listing]
        listed = self.spark.createDataFrame([(f.path, i) for i, f in enumerate(listing)], "path string, pos long")
        keep = listed.join(self.retired_files(), "path", "left_anti").select("pos").collect()
        return [listing[i].path for i in sorted(r["pos"] for r in keep)]

    def read(self, paths: list[str] | None = None) -> DataFrame:
        return read_landing(self.spark, self.spec, self.pending_files() if paths is None else paths)

    def last_days(self, paths: list[str]) -> dict[str, _dt.date | None]:
        """For each of ``paths`` the latest file date among its rows; None if it has rows without one."""
        if not paths:
            return {}
        day = F.to_date(self.spec.file_dt)
        rows = self.spark.read.schema(self.spec.landing_schema).parquet(*paths)
        found = rows.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.max(day).alias("day"), F.bool_or(day.isNull()).alias("undated")).collect()
        days = {_plain_path(r["path"]): None if r["undated"] else r["day"] for r in found}
        return {p: days.get(_plain_path(p), _dt.date.min) for p in paths}

    def retire(self, paths: list[str], batch_id: str) -> None:
        """Records ``paths`` as loaded by ``batch_id``; a repeated call changes nothing."""
        if not paths:
            return
        files = hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()[:12]
        marker = fsx.join(self.ledger, f"{batch_id}-{files}.json")
        if fsx.exists(self.spark, marker):
            return
        fsx.mkdirs(self.spark, self.ledger)
        fsx.write_text(self.spark, marker, json.dumps({"batch_id": batch_id, "files": sorted(paths)}))

    def row_count(self) -> int:
        """Rows in the files not yet retired."""
        return self.read().count()
