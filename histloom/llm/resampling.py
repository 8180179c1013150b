"""Draws the documents that look most like a target set, by importance resampling.

Each feature, a run of words, falls into one of a fixed number of buckets.  The gain of a
bucket says how much more often the target has it than the documents do.  A document's
weight is the mean gain of its features.  With Gumbel noise added, the highest scores are
a sample without replacement in proportion to the exponentials of the weights.

The bucket counts are arrays of fixed size, added up in each task before they move.  The
ranking is a distributed radix sort of a few numbers a document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.llm.common import stored, table, utf8_values
from histloom.llm.radix import ranked

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Gains and scores are whole numbers, this many to one.
SCALE = 1000


#: Digits, ASCII letters in small form, and all bytes of other letters; the rest parts words.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


class FeatureBuckets(dict):
    """The bucket of each feature; remembers a bounded number of them."""

    LIMIT = 1_000_000

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket

    def array(self, text: bytes, longest: int) -> np.ndarray:
        """The buckets of all runs of up to ``longest`` words."""
        if len(self) > self.LIMIT:
            self.clear()
        words = text.translate(WORD_BYTES).split()
        features = words if longest == 1 else [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of a one-column table of texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in utf8_values(batch.column(0)):
                total += np.bincount(known.array(text, longest), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    # at most one row for each bucket
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(found: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each bucket the scaled logarithm of its share in the target to that in the documents."""
    buckets, all_found, all_wanted = len(found), int(found.sum()), int(wanted.sum())
    return np.array([math.floor(SCALE * math.log((int(t) + 1) * (all_found + buckets) / ((int(s) + 1) * (all_wanted + buckets))))
                     for s, t in zip(found, wanted)], np.int64)


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", target_column: str = "text",
             percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, longest: int = 1, seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_features``, ``weight``, ``score`` and ``rank`` from 1, null if not drawn.

    Draws ``percent`` of the documents that have ``min_words`` words.  Ids are integers;
    ties go to the smaller one.  A null or empty text has weight 0 and is never drawn, nor
    is a row without an id, whose score is null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), buckets, longest), bucket_counts(target.select(target_column), buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(buckets)
        for batch in batches:
            found = [known.array(text, longest) for text in utf8_values(batch.column(1))]
            sizes = np.array([len(f) for f in found], np.int64)
            sums = np.array([gains[f].sum() for f in found], np.int64)
            # n words have n runs of one word, n - 1 of two, and so on
            words = np.where(sizes < longest * (longest + 1) // 2, 0, (sizes + longest * (longest - 1) // 2) // longest)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1)), pa.array(words)],
                                             names=["id", "n_features", "weight", "n_words"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = texts.mapInArrow(weigh, "id long, n_features long, weight long, n_words long").withColumn("score", F.col("weight") + noise)
    scored = stored(scored, "scores")
    able = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    places = ranked(scored.where(able), -F.col("score"), F.col("id"))
    last = places.count() * percent // 100
    columns = ["id", "n_features", "weight", "score"]
    rest = scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))
    return places.select(*columns, F.when(F.col("rank") <= last, F.col("rank")).alias("rank")).unionByName(rest)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their score; the tenth that is most like the benchmark has a rank."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")
