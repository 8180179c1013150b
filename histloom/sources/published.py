"""A table that a job replaces as a whole, in one switch, and that may hand out lasting row numbers.

Under the table's folder, each version has a folder of rows and a record in ``records``.
The record is written last and under a temporary name, so readers see the old or the
new version in full.  It also holds the highest row number ever given, so the number of
a removed row is never given again.
"""

from __future__ import annotations

import json
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histloom.sources import files as fsx

_SEQ_WIDTH = 10
#: ``monotonically_increasing_id`` holds the row's place within its task in these bits.
_PLACE_BITS = 33


class PublishedTable:
    """The versions of one table under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._made: set[str] = set()

    def _records(self) -> list[str]:
        return [n for n in fsx.list_names(self.spark, fsx.join(self.root, "records")) if n.endswith(".json")]

    def _latest(self) -> dict:
        names = self._records()
        return json.loads(fsx.read_text(self.spark, fsx.join(self.root, "records", names[-1]))) if names else {"last_number": 0}

    @property
    def last_number(self) -> int:
        """The highest row number ever given; 0 before the first."""
        return self._latest()["last_number"]

    def read(self) -> DataFrame | None:
        """The current rows; None before the first version."""
        record = self._latest()
        if "rows" not in record:
            return None
        return self.spark.read.schema(T.StructType.fromJson(json.loads(record["schema"]))).parquet(record["rows"])

    def write_work(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written beside the table and read back; :meth:`replace` removes it."""
        path = fsx.join(self.root, f"{name}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def numbered(self, df: DataFrame, column: str) -> DataFrame:
        """``df`` with the numbers after the last one given in ``column``, without gaps.

        Each task numbers its own rows; only its row count passes through the driver.
        """
        place = F.monotonically_increasing_id().bitwiseAND((1 << _PLACE_BITS) - 1)
        placed = self.write_work(df.select("*", F.spark_partition_id().alias("_task"), place.alias("_place")), "numbered")
        counts = placed.groupBy("_task").agg(F.count("*").alias("n")).orderBy("_task").collect()
        before = accumulate((r.n for r in counts), initial=self.last_number)
        starts = self.spark.createDataFrame([(r["_task"], start) for r, start in zip(counts, before)], "_task int, _start long")
        number = F.col("_start") + F.col("_place") + 1
        return placed.join(F.broadcast(starts), "_task").select(number.alias(column), *df.columns)

    def replace(self, df: DataFrame, number: str | None = None) -> DataFrame:
        """Makes ``df`` the table's rows and reads them back; ``number`` names its column of row numbers.

        Earlier versions are removed if this object wrote them.
        """
        seq, last = len(self._records()), self.last_number
        path = fsx.join(self.root, f"rows-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        if number is not None:
            last = max(last, self.spark.read.schema(df.schema).parquet(path).agg(F.max(number)).first()[0] or 0)
        fsx.mkdirs(self.spark, fsx.join(self.root, "records"))
        record = {"rows": path, "schema": df.schema.json(), "last_number": last}
        fsx.write_text(self.spark, fsx.join(self.root, "records", f"{seq:0{_SEQ_WIDTH}d}.json"), json.dumps(record))
        for old in self._made:
            fsx.delete_own(self.spark, old)
        self._made = {path}
        return self.read()
