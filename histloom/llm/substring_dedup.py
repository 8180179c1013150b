"""Removal of word passages that an earlier document already has.

A window is a fixed number of consecutive words of one document.  A window is
removed when its word sequence also starts in a document with a smaller id, so
the first document keeps the passage.

The search recompresses the texts.  Each round names runs of one word and pairs
of neighbouring symbols.  A name is a hash of what it stands for, so all tasks
agree on it without exchanging tables.  Whether two symbols join depends only
on a few neighbours; the code tracks how many.  A name whose neighbourhood lies
inside a window is therefore the same wherever that window occurs.  Each window
is filed under the highest such name it has.  Only windows filed under a name
that two documents share can repeat, and only those are compared in full.

Both comparisons are one shuffle each of a few numbers a row.  Windows are compared
by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histloom.llm.common import WordNumbers, mixed, table, unused_name, utf8_values

WINDOW_WORDS = 13
PAIR_ROUNDS = 3
CHUNK_WORDS = 1 << 17
BREAK = np.uint64(0)


class _Symbols:
    """The symbols of a stretch of text after some rounds.

    ``low`` and ``high`` bound the words that decided each symbol; ``span`` is
    the number of words it stands for.
    """

    def __init__(self, words: np.ndarray):
        at = np.arange(len(words), dtype=np.int32)
        self.name, self.low, self.high = words, at, at + 1
        self.span = np.ones(len(words), np.uint64)
        self.made = self.name != BREAK

    def name_runs(self) -> None:
        starts = np.flatnonzero(np.r_[True, self.name[1:] != self.name[:-1]])
        ends = np.r_[starts[1:], len(self.name)]
        length = (ends - starts).astype(np.uint64)
        first = self.name[starts]
        self.made = (length > 1) & (first != BREAK)
        self.name = np.where(self.made, mixed(first, length), first)
        self.low = np.maximum(starts - 1, 0).astype(np.int32)
        self.high = (ends + 1).astype(np.int32)
        self.span = length

    def name_pairs(self, number: int) -> None:
        word = self.name != BREAK
        opens = word & ((mixed(self.name, number) & np.uint64(1)) == 1)
        closes = word & ~opens
        joined = np.r_[opens[:-1] & closes[1:], False]
        # an opening symbol looks at its right neighbour, any other at its left one
        other = np.arange(len(word)) + np.where(opens, 1, -1)
        np.clip(other, 0, len(word) - 1, out=other)
        low, high = np.minimum(self.low, self.low[other]), np.maximum(self.high, self.high[other])
        name, span = self.name.copy(), self.span.copy()
        at = np.flatnonzero(joined)
        name[at] = mixed(self.name[at], self.name[at + 1])
        span[at] += self.span[at + 1]
        stays = np.r_[True, ~joined[:-1]]
        self.name, self.span, self.low, self.high = name[stays], span[stays], low[stays], high[stays]
        self.made = joined[stays]


def window_names(words: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``words``, the name it is filed under."""
    n = len(words)
    best = np.zeros((size, n + 2), np.uint64)
    symbols = _Symbols(np.r_[BREAK, words, BREAK])

    def enter() -> None:
        width = symbols.high - symbols.low
        use = np.flatnonzero(symbols.made & (width <= size))
        rank = (np.minimum(symbols.span[use], 31) << np.uint64(59)) | (symbols.name[use] >> np.uint64(5))
        row, column = width[use] - 1, symbols.low[use]
        best[row, column] = np.maximum(best[row, column], rank)

    enter()
    symbols.name_runs()
    enter()
    for number in range(PAIR_ROUNDS):
        symbols.name_pairs(number + 1)
        enter()
    found = best[0]
    for width in range(2, size + 1):
        found = np.maximum(np.maximum(found[:-1], found[1:]), best[width - 1, : n + 3 - width])
    return found[1:-1]


def window_numbers(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the words of each window."""
    n = len(words) - size + 1
    number, done, power, width = np.zeros(n, np.uint64), 0, words, 1
    while width <= size:
        if size & width:
            number = mixed(number, power[done : done + n])
            done += width
        if width * 2 <= size:
            power = mixed(power[:-width], power[width:])
        width *= 2
    return number


class _Texts:
    """The words of a batch of texts in one array, with a break after each text."""

    def __init__(self, texts: list[bytes], numbers: WordNumbers):
        words = [t.split() for t in texts]
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.r_[0, np.cumsum(self.lengths + 1)][:-1]
        flat: list[bytes] = []
        for w in words:
            flat += w
            flat.append(b"")
        self.words = numbers.array(flat)

    def windows(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stretches of (text number, words from the first window on, starts of the windows in it)."""
        for start in range(0, max(0, len(self.words) - size), CHUNK_WORDS):
            words = self.words[start : start + CHUNK_WORDS + size - 1]
            broken = np.r_[0, np.cumsum(words == BREAK)]
            whole = np.flatnonzero(broken[size:] == broken[:-size])
            text = np.searchsorted(self.starts, whole + start, side="right") - 1
            yield text, words, whole


def _numbers() -> WordNumbers:
    numbers = WordNumbers()
    numbers[b""] = int(BREAK)
    return numbers


#: What a task knows of a row's key within its own batch of documents.
ALONE, FIRST, LATER = 0, 1, 2


def _rows(keys: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each key and document of a batch, the smallest document of a key marked.

    A key that very many documents have would burden one task.  So only its first
    row in a batch keeps the key; the others are settled here, and get a key of
    their own, from which ``_key`` restores the old one.
    """
    key, doc = np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *ids])
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    key, doc = key[new], doc[new]
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[1:] == key[:-1]
    state = np.where(same[:-1], LATER, np.where(same[1:], FIRST, ALONE)).astype(np.int8)
    key = np.where(state == LATER, key ^ (doc << 32), key)
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(state), pa.array(doc)], names=["key", "state", "id"])


def _key() -> Column:
    return F.when(F.col("state") == LATER, F.col("key").bitwiseXOR(F.shiftleft("id", 32))).otherwise(F.col("key"))


ROWS = "key long, state byte, id long"


def _name_rows(size: int):
    """Rows (name, document) of the names that windows are filed under."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _numbers()
        for batch in batches:
            ids, found, owners = batch.column(0).to_numpy(), [], []
            for text, words, whole in _Texts(utf8_values(batch.column(1)), numbers).windows(size):
                names = window_names(words, size)[whole]
                new = np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])][: len(names)]
                found.append(names[new].view(np.int64))
                owners.append(ids[text[new]])
            yield _rows(found, owners)

    return run


def _window_rows(size: int, text_at: int):
    """Rows (window, document) of the windows filed under a shared name; the last two columns hold id and names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _numbers()
        for batch in batches:
            batch = batch.filter(batch.column(batch.num_columns - 2).is_valid())
            ids, shared, found, owners = batch.column(batch.num_columns - 2).to_numpy(), batch.column(batch.num_columns - 1), [], []
            owner = np.repeat(np.arange(len(ids)), np.diff(shared.offsets.to_numpy())).astype(np.uint64)
            wanted = mixed(shared.flatten().to_numpy().view(np.uint64), owner)
            for text, words, whole in _Texts(utf8_values(batch.column(text_at)), numbers).windows(size):
                names = window_names(words, size)[whole]
                use = np.isin(mixed(names, text.astype(np.uint64)), wanted)
                found.append(window_numbers(words, size)[whole[use]].view(np.int64))
                owners.append(ids[text[use]])
            yield _rows(found, owners)

    return run


def _without(text: bytes, covered: np.ndarray) -> bytes:
    """``text`` without its covered words; lines stay, lines left empty go."""
    out, at = [], 0
    for line in text.split(b"\n"):
        words = line.split()
        gone = covered[at : at + len(words)]
        at += len(words)
        if not gone.any():
            out.append(line)
        elif not gone.all():
            out.append(b" ".join([w for w, g in zip(words, gone) if not g]))
    return b"\n".join(out)


def _cut(size: int, text_at: int):
    """Cuts the repeated windows (last column) out of the text; adds the numbers of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _numbers()
        for batch in batches:
            texts, repeats = batch.column(text_at), batch.column(batch.num_columns - 1)
            cut = texts.to_pylist()
            total, removed = np.zeros(len(cut), np.int64), np.zeros(len(cut), np.int64)
            for i, text in enumerate(utf8_values(texts)):
                words = text.split()
                total[i] = len(words)
                if repeats[i].is_valid and len(words) >= size:
                    gone = repeats[i].values.to_numpy().view(np.uint64)
                    hit = np.isin(window_numbers(numbers.array(words), size), gone)
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[: len(hit)] += hit
                    edges[size:] -= hit
                    covered = np.cumsum(edges[:-1]) > 0
                    removed[i] = covered.sum()
                    cut[i] = _without(text, covered).decode()
            columns = [*batch.columns[:-1], pa.array(total), pa.array(removed)]
            columns[text_at] = pa.array(cut, texts.type)
            yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])

    return run


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated windows cut from the text, ``n_words`` before and ``n_removed``.

    Ids are integers.  Rows with one id count as one document, so they take
    nothing from each other.  A row without an id or text stays as it is, and so
    does a text shorter than a window.  Other columns pass through; if one is
    called like an added column, the added one gets a leading underscore.
    """
    total, removed = unused_name(docs, "n_words", "n_removed")
    side_id, side = unused_name(docs, "side_id", "side")
    text_at = docs.columns.index(text_column)
    pair = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)

    def attached(rows: DataFrame, keep: Column) -> DataFrame:
        """``docs`` with the kept keys of each; joined alike both times, so Spark moves the texts once."""
        same = Window.partitionBy("key")
        seen = rows.select("*", *(f("id").over(same).alias(n) for f, n in ((F.min, "first"), (F.max, "last"))),
                           F.max("state").over(same).alias("most"))
        keys = seen.where(keep).groupBy(F.col("id").alias(side_id)).agg(F.collect_set(_key()).alias(side))
        return docs.join(keys.hint("shuffle_hash"), F.col(id_column).cast("long") == F.col(side_id), "left")

    shared = attached(pair.mapInArrow(_name_rows(size), ROWS), (F.col("first") < F.col("last")) | (F.col("most") > ALONE))
    repeats = attached(shared.mapInArrow(_window_rows(size, text_at), ROWS),
                       (F.col("first") < F.col("id")) | (F.col("state") == LATER))
    joined = repeats.drop(side_id)
    schema = T.StructType([*docs.schema.fields, T.StructField(total, T.LongType()), T.StructField(removed, T.LongType())])
    return joined.mapInArrow(_cut(size, text_at), schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of words, how many were removed, and a digest of the words kept."""
    cut = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
