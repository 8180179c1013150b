"""Prepares the ``documents`` table for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that stay;
:func:`run` writes each result as Parquet and hands it to the next stage.

Documents with benchmark items are only dropped after near copies and repeated
passages are gone.  So that no clean text is lost with them, both earlier stages
keep a text in a document without such items if there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.llm.common import sent_if_small, stored, table, unused_name
from histloom.llm.decontamination import contaminated
from histloom.llm.fertility import rate_documents
from histloom.llm.mixing import mix_sources
from histloom.llm.similar_sets import similar_groups
from histloom.llm.substring_dedup import remove_repeats

#: Ids up to this size have room above them for documents that come last.
LAST = 1 << 62


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    return docs.join(sent_if_small(stored(ids.distinct(), name)), "doc_id", "left_anti").select(*docs.columns)


def _with_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of the documents that contain benchmark items."""
    return stored(contaminated(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct(), "with-items")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops what the quality rules reject.

    The verdict depends on text and language only.  It is stored by their hash, so that
    the texts are not stored once more.
    """
    (rated,) = unused_name(docs, "rated")
    marked = docs.withColumn(rated, F.xxhash64("text", F.col("text").isNull(), "lang"))
    verdicts = rate_documents(marked.select("text", "lang", rated), keep_text=False)
    rejected = stored(verdicts.where(~F.coalesce("kept", F.lit(False))).select(rated).distinct(), "rejected")
    return marked.join(sent_if_small(rejected), rated, "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the first without benchmark items, else the first."""
    groups = stored(similar_groups(docs, size=5, percent=80).where("id is not null"), "groups")
    copied = groups.where("id != group").select("group").distinct()
    members = stored(groups.join(sent_if_small(stored(copied, "copied")), "group", "left_semi").select(F.col("id").alias("doc_id"), "group"), "members")
    dirty = _with_items(spark, docs.join(sent_if_small(members.select("doc_id")), "doc_id", "left_semi"), data_dir).withColumn("dirty", F.lit(True))
    ranked = members.join(sent_if_small(dirty), "doc_id", "left").withColumn("dirty", F.coalesce("dirty", F.lit(False)))
    first = ranked.groupBy("group").agg(F.min(F.struct("dirty", "doc_id")).alias("first")).select(F.col("first.doc_id").alias("doc_id"))
    return _without(docs, members.join(first, "doc_id", "left_anti").select("doc_id"), "copies")


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that another document keeps; drops documents of which nothing is left.

    The first document without benchmark items keeps a passage, else the first one.
    """
    order, dirty = unused_name(docs, "order", "dirty")
    last = _with_items(spark, docs, data_dir).withColumn(dirty, F.lit(True))
    place = F.when(F.col(dirty) & F.col("doc_id").between(-LAST, LAST - 1), F.col("doc_id") + LAST).otherwise(F.col("doc_id"))
    texts = docs.join(sent_if_small(last), "doc_id", "left").withColumn(order, place).select(*docs.columns, order)
    total, removed = unused_name(texts, "n_words", "n_removed")
    cut = remove_repeats(texts, id_column=order).where((F.col(removed) == 0) | (F.col(removed) < F.col(total)))
    n_chars = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", n_chars).select(*docs.columns)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    return _without(docs, _with_items(spark, docs, data_dir), "contaminated")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents so that small sources weigh more, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", new_passages),
    ("benchmark decontamination", unseen_by_benchmark),
    ("mixing sources", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
