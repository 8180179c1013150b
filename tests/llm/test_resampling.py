from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from histloom.llm.radix import ranked
from histloom.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn_by_hand(rows, target, percent, longest):
    """The same draw, one document at a time."""
    def buckets(text):
        return [zlib.crc32(f.encode()) % 10_000 for f in features(text, longest)[1]]

    s, t = Counter(b for _, x in rows for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    all_s, all_t = s.total(), t.total()
    out, able = {}, []
    for i, text in rows:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in found]
        weight = sum(gains) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[i] = [len(found), weight, score, None]
        if features(text, 1)[0] >= 20:
            able.append((-score, i))
    for place, (_, i) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        out[i][3] = place
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("longest", [1, 2])
def test_matches_draw_by_hand(spark, documents, longest):
    rng = random.Random(5)
    words = ["Rain", "sun", "été", "x2", "don't", "snow", "Wind,", "fog", "日本", "hail"]
    rows = [(i * 7 - 100, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)] + [(5000, None), (5001, ""), (5002, "?!"), (5003, "rain " * 30_000)]
    target = ["rain and snow " * 5, None, "fog"]
    got = resample(documents(rows).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest)
    assert {r.id: (r.n_features, r.weight, r.score, r.rank) for r in got.collect()} == drawn_by_hand(rows, target, 30, longest)


def test_empty_tables_and_missing_ids(spark, documents):
    none = spark.createDataFrame([], "text string")
    assert resample(documents([]), none).count() == 0
    rows = resample(documents([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)]), none, percent=100).collect()
    assert sorted((r.id or 0, r.rank) for r in rows if r.id) == [(1, 1), (1, 2)] and [r.rank for r in rows if r.id is None] == [None]


def test_places_are_those_of_a_sort(spark):
    rng = random.Random(6)
    rows = [(rng.choice([-5, 0, 3, 2**40, -(2**63), 2**63 - 1]), rng.randrange(-2000, 5000), k) for k in range(3000)]
    got = ranked(spark.createDataFrame(rows, "a long, b long, place long").repartition(6), F.col("a"), F.col("b")).collect()
    got.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 3001)) and [(r.a, r.b) for r in got] == sorted(r[:2] for r in rows)
