"""Language identification with unigram models over a fixed public vocabulary.

Every language has a probability for each piece of the vocabulary.  A word can be
cut into pieces in many ways; its probability in a language is the sum over all of
them, which a forward pass over its characters adds up.  A document goes to the
language in which its words are likeliest.

Words are scored once per task and remembered, and the forward pass runs over
all new words at the same time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.llm.common import mixed, sent_if_small, stored, table, utf8_values
from histloom.llm.fertility import piece_model
from histloom.llm.mixing import uniform
from histloom.llm.neighbours import remainder

#: Documents of each language that the models learn from; a hash of their ids picks them.
SAMPLE_ROWS = 500
SEED = 5
UNKNOWN = "und"
#: Starts a word, as in the vocabulary.
START = "▁"
#: Longer words are added up as logarithms, which takes longer.
MAX_CHARS = 32
#: Added to each piece's count, and the probability of a character that is no piece.
SMOOTHING, STRANGE = 0.05, 1e-7
#: Texts scored together.
BLOCK = 2000
#: Words in one forward pass, few enough for the processor's cache.
TOGETHER = 4000
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def _pieces(model: bytes) -> list[str]:
    import sentencepiece

    read = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [read.id_to_piece(i) if not (read.is_control(i) or read.is_byte(i) or read.is_unknown(i)) else ""
            for i in range(read.get_piece_size())]


@dataclass(frozen=True)
class PieceModels:
    """Piece probabilities, one row a piece and one column a language."""

    languages: tuple[str, ...]
    pieces: list[str]
    chance: np.ndarray

    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of all beginnings of pieces, and the piece each one completes or -1."""
        ends: dict[str, int] = {}
        for number, piece in enumerate(self.pieces):
            for k in range(1, len(piece)):
                ends.setdefault(piece[:k], -1)
            if piece:
                ends[piece] = number
        keys = np.zeros(len(ends), np.uint64)
        codes = list(ends)
        for k in range(max(map(len, codes))):
            at = [i for i, c in enumerate(codes) if len(c) > k]
            keys[at] = mixed(keys[at], np.array([ord(codes[i][k]) for i in at], np.uint64))
        order = np.argsort(keys)
        return keys[order], np.array(list(ends.values()))[order]


class WordChances(dict):
    """Numbers words as they come, and holds the log probability of each in every language."""

    LIMIT = 500_000

    def __init__(self, models: PieceModels):
        super().__init__()
        self.models = models
        self.keys, self.completes = models.steps()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.logs = np.zeros((0, len(self.models.languages)))

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def array(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.forget()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            texts = [w.decode().lower() for w in self.new]
            self.logs = np.concatenate([self.logs, *(self.forward(texts[i : i + TOGETHER]) for i in range(0, len(texts), TOGETHER))])
            self.new = []
        return numbers

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each word, summed over all ways to cut it."""
        marked = [START + word for word in words]
        logs = np.zeros((len(words), len(self.models.languages)))
        for long in (False, True):
            some = [i for i, word in enumerate(marked) if (len(word) > MAX_CHARS) == long]
            if some:
                logs[some] = self._sums([marked[i] for i in some], long)
        return logs

    def _sums(self, parts: list[str], long: bool) -> np.ndarray:
        """As ``forward``; the probabilities of ``long`` words are too small to add up except as logarithms."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        place = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        left = np.repeat(lengths, lengths) - place
        starts, ends, pieces = self._found(chars, left)
        # slot s of a part holds the probability of its first s characters
        slot = np.arange(len(chars)) + np.repeat(np.arange(len(parts)), lengths)
        total = np.full((len(chars) + len(parts), len(self.models.languages)), -np.inf if long else 0.0)
        first = np.cumsum(lengths + 1) - lengths - 1
        total[first] = 0 if long else 1
        by_place = np.argsort(place[starts], kind="stable")
        starts, ends, pieces = starts[by_place], ends[by_place], pieces[by_place]
        chance = np.concatenate([self.models.chance, np.full((1, total.shape[1]), STRANGE)])
        if long:
            chance = np.log(chance)
        edges = np.searchsorted(place[starts], np.arange(place.max(initial=-1) + 2))
        for a, b in zip(edges, edges[1:]):
            # pieces that start at one place of a part end at different ones
            at = slot[starts[a:b]]
            if long:
                total[at + ends[a:b]] = np.logaddexp(total[at + ends[a:b]], total[at] + chance[pieces[a:b]])
            else:
                total[at + ends[a:b]] += total[at] * chance[pieces[a:b]]
        return total[first + lengths] if long else np.log(total[first + lengths])

    def _found(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, piece) of every piece in the text; piece -1 for a character alone that is none."""
        at, key = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        out, length = [], 0
        while len(at):
            key = mixed(key, chars[at + length])
            length += 1
            where = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[where] == key
            piece = np.where(known, self.completes[where], -1)
            full = piece >= 0 if length > 1 else np.ones(len(at), bool)
            out.append((at[full], np.full(full.sum(), length), piece[full]))
            going = known & (left[at] > length)
            at, key = at[going], key[going]
        return tuple(np.concatenate([o[k] for o in out] or [np.zeros(0, np.int64)]) for k in range(3))


def _count_pieces(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        cut, counts = sentencepiece.SentencePieceProcessor(model_proto=model), Counter()
        for batch in batches:
            for text, lang in zip(utf8_values(batch.column(0)), batch.column(1).to_pylist()):
                words = Counter(text.decode().lower().split())
                for pieces, times in zip(cut.encode(list(words), num_threads=1), words.values()):
                    for piece in pieces:
                        counts[lang, piece] += times
        yield pa.RecordBatch.from_pydict({"lang": pa.array([k[0] for k in counts], pa.string()),
                                          "piece": pa.array([k[1] for k in counts], pa.int32()),
                                          "n": pa.array(list(counts.values()), pa.int64())})

    return run


def learn(docs: DataFrame, rows: int = SAMPLE_ROWS, model: bytes | None = None) -> PieceModels:
    """Models from about ``rows`` documents (id, text, lang) of each language; without any, models of no language."""
    model = model or piece_model()
    known = docs.where("id is not null and text is not null and lang is not null")
    shares = stored(known.groupBy("lang").agg((rows / F.count("*")).alias("share")), "languages")
    texts = known.join(sent_if_small(shares), "lang").where(uniform(SEED, "id") < F.col("share")).select("text", "lang")
    counted = texts.mapInArrow(_count_pieces(model), "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    languages = tuple(sorted(set(found["lang"].to_pylist())))
    pieces = _pieces(model)
    counts = np.full((len(pieces), len(languages)), SMOOTHING)
    column = {lang: k for k, lang in enumerate(languages)}
    np.add.at(counts, (found["piece"].to_numpy(), [column[x] for x in found["lang"].to_pylist()]), found["n"].to_numpy())
    return PieceModels(languages, pieces, counts / counts.sum(0))


def _has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


def identify(docs: DataFrame, models: PieceModels, text_column: str = "text") -> DataFrame:
    """The other columns of ``docs``, the likeliest language ``lang_pred`` and its probability ``score``.

    Languages count as equally likely beforehand; the first by name wins a tie.  A
    null text, or one without a letter, is ``und`` with score 0, and so is every text if the
    models know no language.  Columns called like the added ones are replaced.
    """
    rest = [c for c in docs.columns if c not in (text_column, "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordChances(models)
        for batch in batches:
            names, scores = [], []
            texts = utf8_values(batch.column(0))
            if not models.languages:
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                texts = []
            for i in range(0, len(texts), BLOCK):
                words = [t.split() for t in texts[i : i + BLOCK]]
                owner = np.repeat(np.arange(len(words)), list(map(len, words)))
                number = known.array([w for ws in words for w in ws])
                logs = np.stack([np.bincount(owner, known.logs[number, k], len(words)) for k in range(len(models.languages))], 1)
                chance = np.exp(logs - logs.max(1, keepdims=True))
                best = logs.argmax(1)
                for text, b, s in zip(texts[i : i + BLOCK], best, chance.max(1) / chance.sum(1)):
                    found = _has_letter(text)
                    names.append(models.languages[b] if found else UNKNOWN)
                    scores.append(float(s) if found else 0.0)
            columns = [*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "lang_pred", "score"])

    schema = docs.select(*rest, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(text_column, *rest).mapInArrow(run, schema)


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its likeliest language; fold 0 of 5 is held out of what the models learn from."""
    docs = table(spark, data_dir, "documents")
    seen = docs.where(remainder("doc_id", 5) != 0).select(F.col("doc_id").alias("id"), "text", "lang")
    found = identify(docs.select("doc_id", "text"), learn(seen))
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
