from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from histloom.llm import divergence as dv

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, least):
    """Rows (lang, source, part, item, value, rank), comparing all sources term by term."""
    counts, having, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        counts[lang, source] += found
        having[lang].update(found.keys())
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in having[lang].items() if n >= least]

        def share(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: share(counts[lang, s]) for s in sources}
        q = share(sum((counts[lang, s] for s in sources), Counter()))

        def far(a, b, t):
            return (a[t] - b[t]) ** 2 // (a[t] + b[t])

        for s in sources:
            pairs = [(-sum(far(p[s], p[o], t) for t in kept), o) for o in sources - {s}]
            terms = [(-far(p[s], q, t), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.fixture()
def rows():
    rng = random.Random(7)
    words = [a + b for a in ("so", "Li", "é", "ко", "wu", "pa") for b in ("n", "ra", "TT", "ß", "-d")]
    made = [(" ".join(rng.choices(words[rng.randrange(20) :], k=rng.randint(0, 40))), rng.choice(["en", "de", None]), f"s{rng.randrange(7)}") for _ in range(300)]
    # a source without terms, null and empty texts, a language with one source, one with no kept term
    return made + [("12 34", "en", "digits"), (None, "de", None), ("", "", ""), ("one two", "xx", "alone"), ("three", "yy", "a"), ("four", "yy", "b"), ("sora " * 20_000, "en", "s1")]


@pytest.mark.parametrize("memory", [dv.MAX_POSTINGS, 20])
def test_matches_comparison_by_hand(spark, rows, monkeypatch, memory):
    monkeypatch.setattr(dv, "MAX_POSTINGS", memory)
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    got = [tuple(r) for r in dv.source_differences(docs, min_documents=5).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, 5)


def test_runs_and_corrections_with_little_memory(monkeypatch, rows):
    import numpy as np
    import pandas as pd
    import pyarrow as pa

    monkeypatch.setattr(dv, "MAX_POSTINGS", 10)
    batch = pa.RecordBatch.from_pylist([dict(zip(("text", "lang", "source"), (t, la or "", so or ""))) for t, la, so in rows])
    runs = list(dv._index(iter([batch])))
    assert len(runs) > 20 and all(r["term"].to_pylist() == sorted(r["term"].to_pylist(), key=str.encode) for r in runs)

    terms = pd.DataFrame({"sources": [["a", "b"], ["c"], ["b"]], "counts": [np.array([5, 1]), np.array([9]), np.array([4])]})
    groups = pd.DataFrame({"source": ["a", "b", "c"], "total": [5, 5, 9], "kept": 3})
    whole = dv._corrections(terms, groups).groupby(["a", "b"])["more"].sum()
    monkeypatch.setattr(dv, "BLOCK_NUMBERS", 3)
    assert whole[whole != 0].equals((less := dv._corrections(terms, groups).groupby(["a", "b"])["more"].sum())[less != 0])


def test_empty_table(spark):
    assert dv.source_differences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_stay_exact_for_large_counts():
    import numpy as np

    counts, total = np.array([0, 7 * 10**14, 10**15]), np.array([10**15] * 3)
    assert dv.shares(counts, total, 10**6).tolist() == [1 + 10**9 * (c + 2) // (10**15 + 2 * 10**6) for c in counts.tolist()]
