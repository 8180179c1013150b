from __future__ import annotations

import random
import re

import numpy as np
import pytest

from histloom.llm import similar_sets as ss
from histloom.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size=4, percent=85):
    sets = {}
    for i, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_matches_comparison_of_all_pairs(documents, size, percent):
    rng = random.Random(3)
    texts = []
    for n in (3, 4, 5, 9, 15, 30, 60, 120, 300):
        for _ in range(3):
            base = [f"w{rng.randrange(500)}" for _ in range(n)]
            texts.append(base)
            for edits in (1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = f"x{rng.randrange(500)}"
                texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, rows[-1][1].upper())]
    rows += [(2000 + k, rows[-1][1]) for k in range(4)]
    rng.shuffle(rows)
    got = {r.id: (r.n_shingles, r.group) for r in ss.similar_groups(documents(rows).repartition(3), size=size, percent=percent).collect()}
    assert got == brute_force(rows, size, percent)


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(2)
    for n in [*range(1, 80), 150, 700, 3000]:
        for _ in range(8):
            pool = np.unique(rng.integers(0, 2**63, 2 * n + 4, dtype=np.uint64) * np.uint64(2))
            a = rng.permutation(pool)[:n]
            drop = rng.integers(0, n * (100 - percent) // 100 + 1)
            add = max(0, (100 * (n - drop) - percent * n) // percent)
            b = np.r_[a[drop:], np.setdiff1d(pool, a)[:add]]
            both, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            if 100 * both >= percent * union:
                shared = np.intersect1d(ss.signatures(np.sort(a), percent), ss.signatures(np.sort(b), percent))
                assert len(shared), (n, drop, add)


def test_components(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, 50), (7, 7)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), 50: 50, 100: 50}


@pytest.mark.parametrize("rows", [[], [(None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e")]])
def test_empty_table_and_missing_or_repeated_ids(documents, rows):
    got = sorted((r.id or 0, r.n_shingles, r.group) for r in ss.similar_groups(documents(rows)).collect())
    assert got == ([] if not rows else [(0, 2, None), (1, 2, 1), (1, 2, 1)])


def test_shingles_of_unlike_sets_are_not_compared(documents, monkeypatch):
    rng, rows, compared = random.Random(5), [], []
    for k in range(20):
        words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        other = [f"x{i}" if i % 22 == 0 else w for i, w in enumerate(words)]  # about 70 % similar
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(other))]
    rows.append((100, rows[0][1] + " end"))
    exact = ss._linked

    def linked(pairs, members, percent):
        compared.append(members.count())
        return exact(pairs, members, percent)

    monkeypatch.setattr(ss, "_linked", linked)
    got = {r.id: r.group for r in ss.similar_groups(documents(rows)).collect()}
    assert got == {i: 0 if i == 100 else i for i, _ in rows}
    assert compared == [2]
