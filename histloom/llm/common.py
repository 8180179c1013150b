"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histloom.sources import files as fsx


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Makes Spark remove what a finished query shuffled, instead of when the driver next collects garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, name: str) -> str:
    """A new folder in the cluster's shared folder that holds ``df``; what was shuffled for it is gone."""
    conf, path = df.sparkSession.conf, fsx.join(fsx.scratch_root(df.sparkSession, name), "rows")
    before = conf.get(CLEAN_SHUFFLES, "false")
    conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEAN_SHUFFLES, before)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_written(df, name))


def hashed_sample(rows: DataFrame, most: int, *key: str, seed: int = 7) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of ``key``; all of them if they are fewer.

    Each row is judged by itself, so none has to move.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) < int(share * (1 << 53)))


def unused_name(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that ``df`` does not have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


class WordNumbers(dict):
    """64-bit number of each word, the same in every task; remembers a bounded number of words."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number

    def array(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def utf8_values(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The strings of an Arrow column as UTF-8 bytes, empty for nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_string(column.type)
    return [v or b"" for v in column.cast(pa.large_binary() if large else pa.binary()).to_pylist()]


def mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One 64-bit number for each ordered pair of numbers."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


#: What may be sent to every task: so many rows, and so many bytes where rows hold text or arrays.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is measured as small; else Spark moves both sides of a join.

    Meant for stored tables, which are cheap to measure.
    """
    first = df.limit(BROADCAST_ROWS + 1)
    if all(isinstance(f.dataType, T.NumericType) for f in df.schema):
        return F.broadcast(df) if first.count() <= BROADCAST_ROWS else df
    size = first.agg(F.count("*").alias("rows"), F.sum(F.length(F.to_json(F.struct("*")))).alias("bytes")).first()
    return F.broadcast(df) if size.rows <= BROADCAST_ROWS and (size.bytes or 0) <= BROADCAST_BYTES else df


class Steps:
    """Tables stored on the way to a result; a step that replaces one of the same name removes it."""

    def __init__(self) -> None:
        self._paths: dict[str, str] = {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        spark, path = df.sparkSession, _written(df, name)
        self.drop(spark, name)
        self._paths[name] = path
        return spark.read.schema(df.schema).parquet(path)

    def drop(self, spark: SparkSession, *names: str) -> None:
        for name in names:
            if name in self._paths:
                fsx.delete_own(spark, self._paths.pop(name))

    def drop_all(self, spark: SparkSession) -> None:
        self.drop(spark, *self._paths.copy())


def looked_up(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``found``, which has each key once, gives for their key; else nulls.

    Keys that hold more than a thousandth of the rows are at most a thousand.  What they
    find is sent to every task, so their rows stay where they are.
    """
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema if f.name != key]
    known = rows.where(F.col(key).isNotNull())
    hot = F.broadcast(stored(known.groupBy(key).count().where(F.col("count") * 1000 > known.count()).select(key), "hot-keys"))
    here = known.join(F.broadcast(found.join(hot, key, "left_semi")), key, "left").join(hot, key, "left_semi")
    moved = known.join(hot, key, "left_anti").join(found, key, "left")
    return here.unionByName(moved).unionByName(rows.where(F.col(key).isNull()).select("*", *added))
