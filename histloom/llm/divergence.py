"""How the words of each source differ from those of other sources in its language.

The index is built in one pass over the texts.  Each task counts terms in memory, one
posting for each language, source and term.  When the memory is full, and at the end, the
postings leave as a run sorted by term.  Runs go to shards by the hash of their term, where
Spark merges them in sorted order and adds them up.

Two sources are compared over all kept terms of their language.  Most terms occur in few
sources, and for a term that neither has, the difference is the same each time.  So the
comparison starts from that sum and adds a correction for each posting.  Corrections of a
shard are added up before they move.

All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histloom.llm.common import sent_if_small, stored, table, utf8_values

#: A term is kept if so many documents of the language have it.
MIN_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Added to each count, so that no share is 0.
EXTRA = 2
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
#: Postings that a task holds before it lets a run go.
MAX_POSTINGS = 1_000_000
SHARD_TERMS = 100_000
#: Numbers held at once while corrections are worked out.
BLOCK_NUMBERS = 1 << 21

#: ASCII letters in small form, and all bytes of other letters; the rest parts terms.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _run(postings: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The postings as batches, sorted by term."""
    parts = []
    for (lang, source), (times, documents) in postings.items():
        terms = list(times)
        parts.append(pa.table({"lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                               "term": pa.array(terms, pa.binary()).cast(pa.string()), "n": pa.array([times[t] for t in terms], pa.int64()),
                               "documents": pa.array([documents[t] for t in terms], pa.int64())}))
    if parts:
        yield from pa.concat_tables(parts).sort_by([("term", "ascending"), ("lang", "ascending")]).combine_chunks().to_batches(max_chunksize=50_000)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of postings from rows (text, lang, source)."""
    postings: dict = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        for text, lang, source in zip(utf8_values(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            times, documents = postings[lang, source]
            found = Counter(text.translate(TERM_BYTES).split())
            held -= len(times)
            times.update(found)
            documents.update(found.keys())
            held += len(times)
            if held > MAX_POSTINGS:
                yield from _run(postings)
                postings.clear()
                held = 0
    yield from _run(postings)


def shares(counts: np.ndarray, totals: np.ndarray, kept: int) -> np.ndarray:
    """1 + floor(UNIT * (count + EXTRA) / (total + EXTRA * kept)), in three steps that stay within 64 bits."""
    below = np.maximum(totals + EXTRA * kept, 1)
    whole, rest = np.divmod(counts + EXTRA, below)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + more
    return whole + 1


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _corrections(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """What the terms of a shard add to the difference of each two sources of their language.

    ``groups`` holds the sources of the language with their totals.
    """
    groups = groups.sort_values("source", ignore_index=True)
    names, totals, kept = groups["source"], groups["total"].to_numpy(np.int64), int(groups["kept"].iloc[0]) if len(groups) else 0
    place, many = {name: i for i, name in enumerate(names)}, len(names)
    usual = shares(np.zeros(many, np.int64), totals, kept)
    held: dict[int, np.ndarray] = {}
    out = [pd.DataFrame({"a": [], "b": [], "more": []})]

    def flush() -> None:
        for a, (own, back) in held.items():
            for row, columns in ((own, ("a", "b")), (back, ("b", "a"))):
                other = np.flatnonzero(row)
                out.append(pd.DataFrame({columns[0]: names[a], columns[1]: names.to_numpy()[other], "more": row[other]}))
        held.clear()

    step = max(1, BLOCK_NUMBERS // max(many, 1))
    for start in range(0, len(terms), step):
        part = terms.iloc[start : start + step]
        sources = [[place[s] for s in found] for found in part["sources"]]
        term = np.repeat(np.arange(len(part)), [len(s) for s in sources])
        source = np.array([s for found in sources for s in found], np.int64)
        count = np.concatenate([np.zeros(0, np.int64), *part["counts"]]).astype(np.int64)
        there = np.zeros((len(part), many), bool)
        there[term, source] = True
        share = np.repeat(usual[None, :], len(part), axis=0)
        share[term, source] = shares(count, totals[source], kept)
        for a in np.unique(source):
            at = term[source == a]
            more = differences(share[at, a][:, None], share[at]) - differences(usual[a], usual)
            if a not in held and 2 * (len(held) + 1) * many > BLOCK_NUMBERS:
                flush()
            # a source that has the term too brings its own correction; for the others it is added here
            both = held.setdefault(a, np.zeros((2, many), np.int64))
            both += np.stack([more.sum(axis=0), np.where(there[at], 0, more).sum(axis=0)])
    flush()
    return pd.concat(out, ignore_index=True)


def source_differences(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                       min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: how far it is from each other source, and the terms it has more often than its language.

    Rows (``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``); ``part`` is ``pair``
    or ``term``.  Nulls count as empty strings.  A group without kept terms is compared too.
    """
    texts = docs.select(F.col(text_column).alias("text"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                                                           for c, n in ((lang_column, "lang"), (source_column, "source"))))
    runs = texts.mapInArrow(_index, "lang string, source string, term string, n long, documents long")
    counts = runs.repartition("term", "lang").groupBy("term", "lang", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = counts.groupBy("term", "lang").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"),
                                               F.collect_list(F.struct("source", "n")).alias("found")).where(F.col("documents") >= min_documents)
    terms = stored(terms.select("lang", "term", "n", F.col("found.source").alias("sources"), F.col("found.n").alias("counts")), "terms")

    each = terms.select("lang", "term", F.col("n").alias("of_lang"), F.explode(F.arrays_zip("sources", "counts")).alias("at"))
    each = each.select("lang", F.col("at.sources").alias("source"), "term", F.col("at.counts").alias("n"), "of_lang")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    groups = texts.groupBy("lang", "source").agg(F.lit(0).alias("none")).join(each.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = stored(groups.join(langs, "lang", "left").select("lang", "source", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "kept", "lang_total"))), "groups")

    # one copy of a language's sources for each shard of its terms
    shards = stored(langs.select("lang", F.ceil(F.col("kept") / SHARD_TERMS).cast("int").alias("shards")), "shards")
    placed = terms.join(sent_if_small(shards), "lang").withColumn("shard", F.pmod(F.hash("term"), "shards")).drop("shards")
    copies = groups.join(sent_if_small(shards), "lang").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).drop("shards")

    def correct(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _corrections(left, right).assign(lang=key[0])[["lang", "a", "b", "more"]]

    more = placed.groupBy("lang", "shard").cogroup(copies.groupBy("lang", "shard")).applyInPandas(correct, "lang string, a string, b string, more long")
    more = more.groupBy("lang", "a", "b").agg(F.sum("more").alias("more"))

    def share(count: str | int, total: str) -> Column:
        """As in ``shares``."""
        wide = (F.lit(count) if isinstance(count, int) else F.col(count)).cast("decimal(20,0)") + EXTRA
        below = F.greatest(F.col(total) + EXTRA * F.col("kept"), F.lit(1)).cast("decimal(18,0)")
        return F.call_function("div", wide * F.lit(UNIT).cast("decimal(10,0)"), below) + 1

    def difference(p: str, q: str) -> Column:
        return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")

    base = groups.select("lang", "source", "kept", share(0, "total").alias("p"))
    pairs = base.join(base.select("lang", F.col("source").alias("item"), F.col("p").alias("q")), "lang").where("source != item")
    pairs = pairs.join(more.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "more"), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("kept") * difference("p", "q") + F.coalesce("more", F.lit(0))).alias("value"))

    above = each.join(sent_if_small(groups), ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("of_lang", "lang_total")}).where("p > q")
    above = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference("p", "q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison of all sources of the documents, language by language."""
    return source_differences(table(spark, data_dir, "documents"))
