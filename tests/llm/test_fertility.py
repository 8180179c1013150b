from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from histloom.llm import fertility as ft

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ENGLISH = ("the quick survey of rivers and lakes found that water levels had fallen in most places during the long dry summer "
           "while farmers asked for help with their fields and animals because prices kept rising across every region").split()


def expected(text):
    words = WORD.findall(text or "")
    triples = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    covered = {k + d for k in range(len(words) - 2) for d in range(3) if triples[tuple(words[k : k + 3])] > 1}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed)


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", "\n \n", "a", "a\na\n a\nb\x0bc\na", "x y z x y z", "é中文 <ü> " * 30]
    for _ in range(40):
        words = rng.choices(ENGLISH, k=rng.randrange(1, 150))
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\r\n", " # "]) for w in words))
    return texts


def test_counts_match_plain_python(documents, monkeypatch):
    monkeypatch.setattr(ft, "BATCH_WORDS", 100)
    texts = made_up_texts()
    got = {r.doc_id: r for r in ft.rate_documents(documents(list(enumerate(texts)))).collect()}
    model = sentencepiece.SentencePieceProcessor(model_proto=ft.piece_model())
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), text
        assert r.text == text
        pieces = Counter(p for w in WORD.findall(text or "") for p in model.encode(w))
        n = sum(pieces.values())
        if n:
            assert r.chars_per_token == pytest.approx(r.word_chars / n)
            assert r.token_entropy == pytest.approx(-sum(c / n * math.log2(c / n) for c in pieces.values()), abs=1e-9)
            assert r.byte_share == pytest.approx(sum(c for p, c in pieces.items() if model.is_byte(p)) / n)


def test_keeps_prose_and_rejects_noise(documents):
    rng = random.Random(1)
    prose = [(i, " ".join(rng.choices(ENGLISH, k=120))) for i in range(150)]
    noise = [(1000, " ".join(f"{rng.getrandbits(60):x}" for _ in range(80))),
             (1001, " ".join(chr(0x12000 + rng.randrange(400)) * 2 for _ in range(90))),
             (1002, "free offer " * 60)]
    kept = {r.doc_id for r in ft.rate_documents(documents(prose + noise)).where("kept").collect()}
    assert kept == {i for i, _ in prose}


def test_copies_do_not_set_what_is_usual(documents):
    # made-up texts: a long one of many words, copied as it is or with small changes, beside short clean ones
    rng = random.Random(3)
    more = ("house garden window morning letter mountain village teacher student market winter paper music history science nature water "
            "family brother sister mother father kitchen table doctor hospital engine railway station bridge island forest animal bird "
            "weather season spring autumn evening night friend company worker office street corner building church castle museum library "
            "picture story book writer reader language word sentence question answer problem reason system program machine number").split()
    long_text = " ".join(rng.choices(ENGLISH + more, k=1500))
    prose = [(i, " ".join(rng.choices(ENGLISH, k=60))) for i in range(200)]
    same = [(1000 + i, long_text) for i in range(1000)]
    near = [(1000 + i, f"{long_text} {' '.join(rng.choices(more, k=3))} {i}") for i in range(1000)]
    for copies in (same, near):
        assert ft.rate_documents(documents(prose + copies)).where("kept").count() == 1200


def test_band_widens_as_texts_get_fewer(documents):
    # made-up texts; the last is of invented words, which fall into short pieces
    rng = random.Random(5)
    syllables = [a + b for a in "bdfklmnprst" for b in "aeiou"]
    odd = (1000, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(100)))
    prose = [(i, " ".join(rng.choices(ENGLISH, k=60))) for i in range(150)]
    kept = {n: {r.doc_id for r in ft.rate_documents(documents([*prose[:n], odd])).where("kept").collect()} for n in (3, 80, 150)}
    assert kept == {3: {0, 1, 2, 1000}, 80: set(range(80)), 150: set(range(150))}


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, kept int")
    got = ft.rate_documents(df)
    assert got.count() == 0 and "_kept" in got.columns
