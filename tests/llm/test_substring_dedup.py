from __future__ import annotations

import random
import re

import numpy as np
import pytest

from histloom.llm import substring_dedup as sd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size=13):
    """Words kept per document, by comparing every window with every earlier document."""
    first = {}
    words = {i: WORD.findall(t or "") for i, t in rows}
    for i, w in words.items():
        for k in range(len(w) - size + 1):
            key = tuple(w[k : k + size])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < i:
                gone |= set(range(k, k + size))
        out[i] = [x for k, x in enumerate(w) if k not in gone]
    return words, out


def made_up_rows():
    """Random words with planted copies, runs, loops and odd white space."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(40)]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 30, 80)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "a " * 60), (4, "a " * 14 + "b"), (5, "a b " * 30), (6, "b " + "a b " * 9)]
    for i in range(7, 90):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 60))]
        for p in rng.sample(passages, rng.randrange(0, 3)):
            at = rng.randrange(0, len(words) + 1)
            words[at:at] = p[rng.randrange(0, 3) :]
        rows.append((i, rng.choice([" ", "\n", "\t ", "\x0b"]).join(words)))
    rows += [(100 + k, rows[20][1]) for k in range(5)] + [(200, "é ü " * 20), (201, "x é ü " + "é ü " * 15)]
    rng.shuffle(rows)
    return rows


def test_matches_comparison_of_all_windows(documents):
    rows = made_up_rows()
    words, kept = brute_force(rows)
    got = {r.doc_id: r for r in sd.remove_repeats(documents(rows).repartition(3)).collect()}
    assert got.keys() == words.keys()
    for i, r in got.items():
        assert WORD.findall(r.text or "") == kept[i], i
        assert (r.n_words, r.n_removed) == (len(words[i]), len(words[i]) - len(kept[i]))
        assert (r.lang, r.source) == ("en", "made-up")
    assert got[0].text is None and got[2].text == " \n\t "
    assert any(r.n_removed for r in got.values())


def test_window_name_depends_on_the_window_alone():
    rng = np.random.default_rng(1)
    inner = rng.integers(1, 5, 40).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    expected = sd.window_names(inner, 13)
    for _ in range(50):
        before, after = (rng.integers(1, 5, rng.integers(0, 20)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in "ab")
        names = sd.window_names(np.r_[before, inner, after], 13)
        assert (names[len(before) : len(before) + len(expected)] == expected).all()


def test_long_texts_cross_chunks(documents, monkeypatch):
    monkeypatch.setattr(sd, "CHUNK_WORDS", 50)
    numbers = sd._numbers()
    text = " ".join(str(k % 37) for k in range(400)).encode()
    texts = sd._Texts([text, b"", text], numbers)
    got = [(int(t), int(n)) for t, words, whole in texts.windows(13)
           for t, n in zip(t, sd.window_numbers(words, 13)[whole])]
    whole = sd.window_numbers(numbers.array(text.split()), 13).tolist()
    assert got == [(0, n) for n in whole] + [(2, n) for n in whole]


def test_ids_repeated_or_missing_and_clashing_columns(spark):
    long_text = " ".join(f"v{k}" for k in range(20))
    rows = [(1, long_text, 7, "s"), (1, long_text, 8, "s"), (None, long_text, 9, "s"), (2, "x " + long_text, 10, "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int, side string")
    got = {r.n_words: (r.text, r._n_words, r.n_removed) for r in sd.remove_repeats(df).collect()}
    assert got == {7: (long_text, 20, 0), 8: (long_text, 20, 0), 9: (long_text, 20, 0), 10: ("x", 21, 20)}


def test_empty_table(documents):
    assert sd.remove_repeats(documents([])).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 8, 13])
def test_window_numbers_tell_windows_apart(size):
    words = np.arange(1, 30, dtype=np.uint64)
    assert len(set(sd.window_numbers(words, size).tolist())) == len(words) - size + 1
