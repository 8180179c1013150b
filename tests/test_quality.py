"""Environment spellings and replayed files, against a brute-force count in Python."""

from __future__ import annotations

from collections import defaultdict

from builders import ITEM, history_df, landed, landing_df, version
from histloom.operators import quality

LANDING = [
    landed(1, 1, 2, env="PROD"),
    landed(1, 1, 2, env="PROD"),
    landed(2, 1, 2, env="PROD"),
    landed(3, 1, 2, env="test "),
    landed(None, 1, 2, env="test "),
    landed(4, 1, 2, env=None),
    landed(5, 2, 3, env="prod"),
    landed(5, 1, 3, env="prod"),
    landed(6, None, 3, env="prod"),
    landed(7, 9, 4, env=" Uat"),
]
HISTORY = [version(1, 1, 1), version(3, 7, 1, env="test"), version(5, 1, 1), version(6, 4, 1)]


def _canon(e):
    return e.strip(" ").lower()


def _brute_variants(landing, history):
    rows = defaultdict(int)
    keys = defaultdict(set)
    for r in landing:
        env = r[5]
        if env is not None and env != _canon(env):
            rows[env] += 1
            if r[0] is not None:
                keys[env].add(r[0])
    canonical = {(r[0], r[5]) for r in [*landing, *history] if r[0] is not None and r[5] is not None and r[5] == _canon(r[5])}
    return sorted(
        ("item", env, _canon(env), n, len(keys[env]), sum((k, _canon(env)) in canonical for k in keys[env]))
        for env, n in rows.items()
    )


def test_environment_variants(spark):
    got = quality.environment_variants(landing_df(spark, LANDING), history_df(spark, HISTORY), ITEM)
    assert sorted(map(tuple, got.collect())) == _brute_variants(LANDING, HISTORY)
    assert ("item", "PROD", "prod", 3, 2, 1) in _brute_variants(LANDING, HISTORY)


def _brute_replays(landing, history):
    seen = {(r[0], r[5], r[2]) for r in history}
    files = defaultdict(lambda: [None, 0, 0])
    for r in landing:
        f = files[r[3]]
        f[0] = r[4] if f[0] is None else max(f[0], r[4])
        f[1] += 1
        if None not in (r[0], r[5], r[2]) and (r[0], r[5], r[2]) in seen:
            f[2] += 1
    return sorted((name, dt, n, s, n == s) for name, (dt, n, s) in files.items())


def test_replayed_files(spark):
    landing = [*LANDING, landed(1, 1, 1), landed(1, 1, 1), landed(5, 1, 1)]
    got = quality.replayed_files(landing_df(spark, landing), history_df(spark, HISTORY), ITEM)
    want = _brute_replays(landing, HISTORY)
    assert sorted(map(tuple, got.collect())) == want
    assert [w[-1] for w in want if w[0] == "f1"] == [True]
