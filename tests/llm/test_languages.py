from __future__ import annotations

import zlib

import numpy as np
import pytest

from histloom.llm import languages as lg


def all_cuts(word, chance):
    """Probability of a word by trying every way to cut it."""
    if not word:
        return 1.0
    total = 0.0
    for k in range(1, len(word) + 1):
        if word[:k] in chance or k == 1:
            total += chance.get(word[:k], lg.STRANGE) * all_cuts(word[k:], chance)
    return total


def test_forward_pass_sums_all_cuts():
    rng = np.random.default_rng(1)
    pieces = ["", "a", "b", "ab", "abb", "bb", "ba", "▁", "▁a", "▁ab", "é", "aé", "abbab"]
    models = lg.PieceModels(("x", "y"), pieces, rng.dirichlet(np.ones(len(pieces)), 2).T)
    words = ["".join(rng.choice(list("abéz"), rng.integers(1, 9))) for _ in range(60)] + ["a"]
    got = lg.WordChances(models).forward(words)
    for word, row in zip(words, got):
        for k in range(2):
            chance = {p: models.chance[i, k] for i, p in enumerate(pieces) if p}
            assert row[k] == pytest.approx(np.log(all_cuts("▁" + word, chance)))


def test_identifies_languages_and_odd_texts(documents):
    english = "The people of the town were waiting for the train that would bring the news from the city. "
    german = "Die Leute der Stadt warteten auf den Zug, der die Nachrichten aus der Hauptstadt bringen sollte. "
    rows = [(i, (english if i % 2 else german) * 3) for i in range(20)]
    seen = documents(rows).selectExpr("doc_id id", "text", "if(doc_id % 2 = 1, 'en', 'de') lang")
    models = lg.learn(seen, rows=5)
    odd = [(100, None), (101, ""), (102, "123 --- !"), (103, "the news of the city"), (104, "die nachrichten aus der stadt"),
           (105, "x" * 5000), (106, english * 3000), (107, "中文")]
    got = {r.doc_id: (r.lang_pred, r.score) for r in lg.identify(documents(odd), models).collect()}
    assert got[100] == got[101] == got[102] == ("und", 0.0)
    assert got[103][0] == got[106][0] == "en" and got[104][0] == "de"
    assert {got[105][0], got[107][0]} <= {"en", "de"} and all(0 <= s <= 1 for _, s in got.values())
    assert lg.identify(documents([]), models).count() == 0


def test_held_out_accuracy(spark, data_root):
    got = lg.identified_documents(spark, f"{data_root}/sf0.01").toPandas()
    assert (got.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in got.doc_id]).all()
    both = got.merge(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").toPandas(), on="doc_id")
    both = both[both.held_out & both.lang.notna()]
    assert (both.lang_pred == both.lang).mean() > 0.95


def test_long_words_are_scored_whole():
    models = lg.PieceModels(("a", "b"), ["▁", "x", "xy", "y", "yx"], np.array([[0.2, 0.1], [0.3, 0.2], [0.1, 0.4], [0.2, 0.2], [0.2, 0.1]]))
    word = "▁" + "xyy" * 400 + "z"
    sums = np.full((len(word) + 1, 2), -np.inf)
    sums[0] = 0
    for end in range(1, len(word) + 1):
        for length in (1, 2):
            piece = word[end - length : end] if end >= length else None
            chance = models.chance[models.pieces.index(piece)] if piece in models.pieces else np.full(2, lg.STRANGE if length == 1 else 0)
            with np.errstate(divide="ignore"):
                sums[end] = np.logaddexp(sums[end], sums[end - length] + np.log(chance)) if piece else sums[end]
    got = lg.WordChances(models).forward(["xy", word[1:], "y"])
    assert np.allclose(got[1], sums[-1]) and np.allclose(got[2], np.log([0.2 * 0.2, 0.1 * 0.2]))


def test_nothing_to_learn_from(documents):
    models = lg.learn(documents([]).selectExpr("doc_id as id", "text", "lang"))
    assert lg.identify(documents([]), models).count() == 0
    assert [(r.lang_pred, r.score) for r in lg.identify(documents([(1, "some words")]), models).collect()] == [("und", 0.0)]
