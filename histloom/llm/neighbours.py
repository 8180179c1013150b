"""Text quality by a vote of the most similar labelled documents.

A text becomes counts of pairs of neighbouring character classes, weighted by
rarity and reduced to a latent-semantic vector.  The vectors of a bounded sample of
labelled documents go to every task.  Each document is compared with all of them in
blocks, exactly, and its nearest ones vote with the weight of their similarity.

Letters keep their identity only roughly (vowels, groups of consonants, capitals),
so the vector shows how a text is written rather than what it is about.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.llm.common import hashed_sample, table, utf8_values

#: Labelled documents that the vote knows; a hash of their ids picks them.
SAMPLE_ROWS = 4096
LATENT = 48
NEIGHBOURS = 25
BLOCK = 256

CLASSES = ("aeiou", "bcdfg", "hjklm", "npqrs", "tvwxyz", "AEIOU", "BCDFGHJKLM", "NPQRSTVWXYZ", "0123456789", " ", "\n", "\t\r\x0b\x0c",
           ".", ",", "!", "?", "'\"`", ":;", "-_", "()[]{}", "<>", "/\\", "|", "#", "$", "%", "&", "*", "@", "+=~^")
#: Then other control characters, and lead and continuation bytes of other characters.
WIDTH = len(CLASSES) + 3
TERMS = WIDTH * WIDTH + 1


def _class_table() -> np.ndarray:
    of = np.full(256, len(CLASSES), np.int32)
    for number, chars in enumerate(CLASSES):
        of[list(chars.encode())] = number
    of[0x80:0xC0], of[0xC0:] = WIDTH - 2, WIDTH - 1
    return of


def term_shares(texts: list[bytes]) -> np.ndarray:
    """Per text, the square roots of its terms' shares; the last term is a word that follows itself."""
    of = _class_table()
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts):
        code = of[np.frombuffer(text, np.uint8)]
        if len(code) > 1:
            row[:-1] = np.bincount(code[:-1] * WIDTH + code[1:], minlength=TERMS - 1) / (len(code) - 1)
            words = text.split()
            row[-1] = sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1)
    return np.sqrt(out)


@dataclass(frozen=True)
class Voters:
    """The labelled sample as latent-semantic unit vectors."""

    weight: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, labels: np.ndarray, latent: int = LATENT) -> Voters:
        weight = np.log((1 + len(shares)) / (1 + (shares > 0).sum(0))).astype(np.float32) + 1
        matrix = shares * weight
        rng = np.random.default_rng(0)
        basis = rng.standard_normal((shares.shape[1], min(latent, *shares.shape))).astype(np.float32)
        for _ in range(6):
            basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
        return cls(weight, basis, _unit(matrix @ basis), labels.astype(np.float32))

    def score(self, shares: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among the nearest, by similarity; the overall share without any."""
        near = _unit((shares * self.weight) @ self.basis) @ self.vectors.T
        k = min(neighbours, near.shape[1])
        at = np.argpartition(near, near.shape[1] - k, axis=1)[:, -k:]
        # unit vectors of texts are all alike to a degree: what counts is by how much they differ
        similar = np.take_along_axis(near, at, 1)
        weight = np.where(similar > 0, 1 / (1.001 - np.clip(similar, 0, 1)), 0)
        total = weight.sum(1)
        vote = (weight * self.labels[at]).sum(1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, vote, self.labels.mean()), 0, 1).astype(float)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def _share_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.tobytes() for row in term_shares(utf8_values(batch.column(0)))]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["shares", "label"])


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Voters | None:
    """Voters, or None without any, from about ``rows`` of ``labels`` (id, label 0 or 1) and their texts in ``docs`` (id, text)."""
    usable = labels.where("id is not null and label in (0, 1)")
    sample = hashed_sample(usable, rows, "id")
    found = docs.join(F.broadcast(sample), "id").select("text", "label").mapInArrow(_share_rows, "shares binary, label int")
    got = found.toArrow()
    if not got.num_rows:
        return None
    order = sorted(range(got.num_rows), key=lambda i: (got["shares"][i].as_py(), got["label"][i].as_py()))
    shares = np.stack([np.frombuffer(got["shares"][i].as_py(), np.float32) for i in order])
    return Voters.fit(shares, got["label"].to_numpy()[order])


def score_texts(docs: DataFrame, voters: Voters | None, text_column: str = "text") -> DataFrame:
    """The other columns of ``docs`` and ``score``, from 0 to 1; a column of that name is replaced.

    Empty and null texts get the overall share of label 1, and without voters all get 0.5.
    """
    rest = [c for c in docs.columns if c not in (text_column, "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_values(batch.column(0))
            blocks = (texts[i : i + BLOCK] for i in range(0, len(texts), BLOCK))
            scores = [voters.score(term_shares(block)) if voters else np.full(len(block), 0.5) for block in blocks]
            columns = [*batch.columns[1:], pa.array(np.concatenate([np.zeros(0), *scores]))]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "score"])

    chosen = docs.select(text_column, *rest)
    return chosen.mapInArrow(run, docs.select(*rest, F.lit(0.0).alias("score")).schema)


def remainder(id_column: str, by: int) -> Column:
    """A fixed fold of each id, from 0 to ``by`` - 1."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % by


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its quality score; fold 1 of 3 is held out of the labels that the vote knows."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(remainder("doc_id", 3) != 1)
    voters = learn(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label")))
    scored = score_texts(docs.select("doc_id", "text"), voters)
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
