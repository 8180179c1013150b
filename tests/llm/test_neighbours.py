from __future__ import annotations

import zlib

import numpy as np
import pytest

from histloom.llm import neighbours as nb

PROSE = "The river was low this year, and people walked across it to the market town. They bought bread number {}."
NOISE = "BUY|||NOW $$$ ### click*** {} %%% <<win>> &&& FREE!!! "


def test_block_scores_match_a_plain_vote():
    rng = np.random.default_rng(3)
    shares = np.abs(rng.standard_normal((60, nb.TERMS))).astype(np.float32)
    voters = nb.Voters.fit(shares[:40], rng.integers(0, 2, 40))
    got = voters.score(shares[40:], 5)
    for row, score in zip(shares[40:], got):
        v = (row * voters.weight) @ voters.basis
        near = voters.vectors @ (v / np.linalg.norm(v))
        best = np.argsort(-near)[:5]
        weight = [1 / (1.001 - near[i]) if near[i] > 0 else 0 for i in best]
        assert score == pytest.approx(sum(w * voters.labels[i] for w, i in zip(weight, best)) / sum(weight), rel=1e-3)


def test_tells_noise_from_prose(spark, documents):
    rows = [(i, (PROSE if i % 2 else NOISE).format(i) * 3) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "x"), (103, PROSE * 2000)]
    docs = documents(rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None), (None, 1), (999, 1)], "id long, label int")
    voters = nb.learn(docs.selectExpr("doc_id as id", "text"), labels)
    assert len(voters.labels) == 40
    got = {r.doc_id: r.score for r in nb.score_texts(docs, voters).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(60))
    assert got[100] == got[101] == got[102] == pytest.approx(0.5) and got[103] > 0.5
    assert nb.score_texts(documents([]), voters).count() == 0


def test_held_out_accuracy(spark, data_root):
    got = nb.scored_documents(spark, f"{data_root}/sf0.01").toPandas()
    assert (got.held_out == [zlib.crc32(str(i).encode()) % 3 == 1 for i in got.doc_id]).all()
    both = got.merge(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").toPandas(), on="doc_id")
    both = both[both.held_out]
    rank = both.score.rank()
    good = both.quality == 1
    auc = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    print("accuracy", (both.predicted == both.quality).mean(), "AUC", auc)
    assert (both.predicted == both.quality).mean() > 0.93 and auc > 0.93


def test_nothing_to_learn_from(spark, documents):
    labels = spark.createDataFrame([], "id long, label int")
    assert nb.learn(documents([]).selectExpr("doc_id as id", "text"), labels) is None
    assert [r.score for r in nb.score_texts(documents([(1, "words"), (2, None)]), None).collect()] == [0.5, 0.5]
