"""Quality rules from how a public tokeniser cuts a text.

Natural text of a language that a tokeniser knows falls into few, long and
varied pieces.  Shouting, symbol noise and broken encodings fall into many short
pieces, single bytes or a few pieces over and over.  Three measures show this:

- characters per token;
- the share of byte-fallback tokens, for characters outside the vocabulary;
- the entropy of the document's tokens in bits.

Each script has a wide band of accepted values.  Within a language, texts far
outside what is usual there fail too: below the lower quartile by three times the
quartiles' distance, over the texts of that language.  A text and its copies count once,
also copies with small changes: they share the smallest hash of their word triples.  The distance has a lower bound for languages whose texts are
mostly alike, and grows as their number falls.  Entropy grows with length, so a text that is varied for its length passes
whatever longer texts have.  Plain counts (words, symbols,
repeated lines and word triples) are returned beside them; very short texts and
texts that mostly repeat themselves fail on those alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histloom.llm.common import mixed, sent_if_small, stored, table, unused_name, utf8_values

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: Number of texts of a language at which its band is twice as wide as with very many; fewer widen it further.
FEW = 20
#: Distance of a language's band from its quartiles, in times their distance.
FENCE = 3.0
#: Least distance of the band from the lower quartile: a share of the characters per token, and bits.
LEAST_CHARS, LEAST_BITS = 0.06, 0.5
#: Share of the most entropy that so many tokens can have, from which a text is varied for its length.
VARIED = 0.7
#: Words handled at once; a longer text is handled alone.
BATCH_WORDS = 300_000


@dataclass(frozen=True)
class Band:
    """Values a text of some script may have."""

    min_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: Scripts by the highest code point of a word, up to and without ``below``.
SCRIPTS = (("latin", 0x370), ("greek", 0x400), ("cyrillic", 0x530), ("other", 0x2000), ("latin", 0x2E80), ("east_asian", 0x110000))
BANDS = {
    "latin": Band(1.6, 0.10, 3.5),
    "greek": Band(0.8, 0.30, 3.0),
    "cyrillic": Band(1.2, 0.20, 3.5),
    "other": Band(0.3, 0.95, 2.5),
    "east_asian": Band(0.3, 0.90, 3.0),
}
NAMES = tuple(BANDS)


class WordPieces(dict):
    """Numbers words as they come, and holds the pieces of each."""

    LIMIT = 500_000

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.edges = np.array([below for _, below in SCRIPTS])
        self.script_at = np.array([NAMES.index(name) for name, _ in SCRIPTS])
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.pieces = np.zeros(0, np.int32)
        self.hashes = np.zeros(0, np.uint64)
        self.ends, self.chars, self.bytes, self.script = (np.zeros(0, np.int64) for _ in range(4))

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def array(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.forget()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            texts = [w.decode() for w in self.new]
            cut = self.model.encode(texts, num_threads=1)
            lengths = np.fromiter(map(len, cut), np.int64, len(cut))
            flat = np.fromiter((i for c in cut for i in c), np.int32, int(lengths.sum()))
            of = np.repeat(np.arange(len(cut)), lengths)
            last = self.ends[-1] if len(self.ends) else 0
            self.pieces = np.r_[self.pieces, flat]
            self.ends = np.r_[self.ends, last + np.cumsum(lengths)]
            self.chars = np.r_[self.chars, np.fromiter(map(len, texts), np.int64, len(texts))]
            self.bytes = np.r_[self.bytes, np.bincount(of, self.is_byte[flat], len(cut)).astype(np.int64)]
            highest = np.fromiter((ord(max(t)) for t in texts), np.int64, len(texts))
            self.script = np.r_[self.script, self.script_at[np.searchsorted(self.edges, highest, side="right")]]
            self.hashes = np.r_[self.hashes, np.fromiter(map(xxhash.xxh3_64_intdigest, self.new), np.uint64, len(self.new))]
            self.new = []
        return numbers


def _repeated(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of three words that its document has twice."""
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero(doc[2:] == doc[:-2])
    key = mixed(mixed(words[at].astype(np.uint64), words[at + 1].astype(np.uint64)), words[at + 2].astype(np.uint64))
    key = mixed(key, doc[at].astype(np.uint64))
    order = np.argsort(key)
    same = np.r_[False, key[order][1:] == key[order][:-1], False]
    twice = at[order[same[:-1] | same[1:]]] if len(at) else at
    for k in range(3):
        covered[twice + k] = True
    return covered


def _content(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """The smallest hash of each document's word triples, 0 without any; near copies mostly share it."""
    at, found = np.flatnonzero(doc[2:] == doc[:-2]), np.zeros(n, np.uint64)
    if len(at):
        starts = np.flatnonzero(np.r_[True, doc[at][1:] != doc[at][:-1]])
        found[doc[at[starts]]] = np.minimum.reduceat(mixed(mixed(hashes[at], hashes[at + 1]), hashes[at + 2]), starts)
    return found.view(np.int64)


def _measures(texts: list[bytes], known: WordPieces) -> dict[str, np.ndarray]:
    words = [t.split() for t in texts]
    n = len(texts)
    counts = np.fromiter(map(len, words), np.int64, n)
    number = known.array([w for ws in words for w in ws])
    doc = np.repeat(np.arange(n), counts)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc, values, n).astype(np.int64)

    length = np.diff(np.r_[0, known.ends])[number]
    first = known.ends[number] - length
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    piece = known.pieces[np.repeat(first, length) + step]
    key = np.sort(np.repeat(doc, length) * len(known.is_byte) + piece)
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    times = np.diff(np.r_[new, len(key)]).astype(float)
    tokens = total(length)
    whole = np.maximum(tokens, 1)
    entropy = np.log2(whole) - np.bincount(key[new] // len(known.is_byte), times * np.log2(np.maximum(times, 1)), n) / whole
    script = np.stack([total(known.script[number] == s) for s in range(len(NAMES))]).argmax(0)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    return {
        "n_words": counts,
        "word_chars": total(known.chars[number]),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": total(_repeated(number, doc)),
        "chars_per_token": total(known.chars[number]) / whole,
        "byte_share": total(known.bytes[number]) / whole,
        "token_entropy": np.maximum(entropy, 0.0),
        "script": script,
        "content": _content(known.hashes[number], doc, n),
    }


def _verdict(m: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    least, most, entropy = (np.array([getattr(b, f) for b in BANDS.values()])[m["script"]]
                            for f in ("min_chars_per_token", "max_byte_share", "min_entropy"))
    inside = (m["chars_per_token"] >= least) & (m["byte_share"] <= most) & (m["token_entropy"] >= entropy)
    return failed, ~failed & inside


ADDED = (("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()), ("n_dup_lines", T.LongType()),
         ("n_repeat_words", T.LongType()), ("base_failed", T.BooleanType()), ("kept", T.BooleanType()), ("chars_per_token", T.DoubleType()),
         ("byte_share", T.DoubleType()), ("token_entropy", T.DoubleType()), ("script", T.StringType()))
#: What the texts of a language are told apart by; not part of the result.
CONTENT = ("content", T.LongType())


def _measure(model: bytes, text_at: int, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordPieces(model)
        for batch in batches:
            texts = utf8_values(batch.column(text_at))
            part = np.cumsum([len(t) for t in texts]) // (BATCH_WORDS * 6)
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                found = _measures(texts[a:b], known)
                found["base_failed"], found["kept"] = _verdict(found)
                found["script"] = np.array(NAMES, object)[found["script"]]
                columns = [*batch.slice(a, b - a).columns, *(pa.array(found[name]) for name, _ in (*ADDED, CONTENT))]
                if not keep_text:
                    columns[text_at] = pa.nulls(b - a, columns[text_at].type)
                yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])

    return run


def piece_model(path: str | None = None) -> bytes:
    """The tokeniser's file, read once where the job starts."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def rate_documents(docs: DataFrame, text_column: str = "text", lang_column: str | None = "lang",
                   model: bytes | None = None, keep_text: bool = True) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept`` for each row.

    A null text counts as empty and fails.  Without a language a text is held
    against others of its script.  Added columns whose name is taken get a leading
    underscore.  ``model`` is a sentencepiece model with byte fallback.  Without
    ``keep_text`` the text column comes back null, which saves storing it.
    """
    measured = (*ADDED, CONTENT)
    wanted = dict(zip((name for name, _ in measured), unused_name(docs, *(name for name, _ in measured))))
    added = [T.StructField(wanted[name], kind) for name, kind in measured]
    run = _measure(model or piece_model(), docs.columns.index(text_column), keep_text)
    rated = stored(docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added])), "rated")

    group, low, least = unused_name(rated, "band", "low_chars", "low_entropy")
    of = F.col(wanted["script"]) if lang_column is None else F.coalesce(F.col(lang_column).cast("string"), wanted["script"])
    chars, entropy = F.col(wanted["chars_per_token"]), F.col(wanted["token_entropy"])
    distinct = (rated.where(~F.col(wanted["base_failed"])).groupBy(of.alias(group), wanted["content"])
                .agg(F.min(F.struct(F.xxhash64(chars, entropy), chars.alias("chars"), entropy.alias("entropy"))).alias("any")).select(group, "any.*"))
    quartiles = distinct.groupBy(group).agg(*(F.percentile_approx(c, [0.25, 0.75]).alias(c) for c in ("chars", "entropy")), F.count("*").alias("n"))

    def fence(column: str, width: Column) -> Column:
        lower, upper = F.col(column)[0], F.col(column)[1]
        return lower - F.greatest(FENCE * (upper - lower), width) * (1 + FEW / F.col("n"))

    # few rows: joined without moving the documents, of which one language may have most
    bands = sent_if_small(stored(quartiles.select(
        group, fence("chars", LEAST_CHARS * F.col("chars")[0]).alias(low), fence("entropy", F.lit(LEAST_BITS)).alias(least)), "bands"))
    varied = VARIED * F.log2(F.greatest(F.col(wanted["word_chars"]) / F.greatest(chars, F.lit(1e-9)), F.lit(1.0)))
    usual = (chars >= F.coalesce(low, F.lit(0.0))) & (entropy >= F.least(F.coalesce(least, F.lit(0.0)), varied))
    joined = rated.join(bands.withColumnRenamed(group, f"{group}_of"), of == F.col(f"{group}_of"), "left")
    return joined.withColumn(wanted["kept"], F.col(wanted["kept"]) & usual).drop(wanted["content"], low, least, f"{group}_of")


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the counts and measures and whether the quality rules keep it."""
    return rate_documents(table(spark, data_dir, "documents").select("doc_id", "text", "lang"), keep_text=False).drop("text", "lang")
