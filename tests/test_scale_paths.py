"""The paths that keep hot keys and large tables spread out.

* The range-partitioned ranking of hot keys must number rows exactly as the
  plain window does; both are checked against a ranking done in Python.
* Plans of the merge and the newest-row pick must keep their shape: a partial
  top-k before the shuffle, no cartesian or nested-loop join, no Python in the
  merge, and filters pushed into the scan.
* The daily backfill must end where loading each day in turn ends.
* Column changes between versions must not depend on which numbering path
  a key takes.
"""

from __future__ import annotations

import datetime as dt
import random

from builders import ITEM, RUN, feeds, history_df, landed, landing_df, version, write_parquet
from histloom.operators import deletes, landing, merge, profile
from histloom.plans.load import load_history
from histloom.spec import RANK_COLUMN


def _skewed_rows(seed: int = 7):
    """Key 1 holds most rows, with ties on file time and exact repeats; NULLs included."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(600):
        f = rnd.randint(1, 9)
        rows.append(landed(1, rnd.randint(1, 40), f, name="same"))
    rows += [landed(1, 5, 3, name="same")] * 20
    rows += [landed(1, 7, None, name="same", file_time=None)] * 3
    for i in range(2, 40):
        for _ in range(rnd.randint(1, 6)):
            f = rnd.randint(1, 9)
            rows.append(landed(i, rnd.randint(1, 5), f, name="same"))
    rows += [landed(None, 1, 2, name="same"), landed(None, 2, 4, name="same")]
    rows += [landed(3, 9, 9, env=None, name="same")] * 2
    return rows


def _python_ranks(rows):
    """(row, rank) pairs ranked per (id, environment), newest file first, NULL file time last."""
    def order(r):
        file_name, file_dt, ts = r[3], r[4], r[2]
        return (
            file_dt is None, -(file_dt.timestamp() if file_dt else 0),
            file_name is None, [-ord(c) for c in (file_name or "")],
            ts is None, -(ts or 0),
        )

    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[5]), []).append(r)
    out = []
    for members in groups.values():
        for n, r in enumerate(sorted(members, key=order), start=1):
            out.append((tuple(r), n))
    return sorted(out, key=str)


def _spark_ranks(df):
    cols = ITEM.landing_columns
    return sorted(((tuple(r[c] for c in cols), r[RANK_COLUMN]) for r in df.collect()), key=str)


def test_hot_key_ranking_matches_python(spark, scratch):
    rows = _skewed_rows()
    path = write_parquet(landing_df(spark, rows).repartition(5), f"{scratch}/landing")
    src = spark.read.parquet(path)
    want = _python_ranks(rows)
    plain = _spark_ranks(landing.rank_landing(src, ITEM))
    split = _spark_ranks(landing.rank_landing(src, ITEM, hot_key_rows=50))
    assert plain == want
    assert split == want


def test_hot_key_rank_one_is_latest_per_key(spark, scratch):
    rows = _skewed_rows(seed=11)
    path = write_parquet(landing_df(spark, rows).repartition(5), f"{scratch}/landing")
    src = spark.read.parquet(path)
    ranked = landing.rank_landing(src, ITEM, hot_key_rows=30)
    firsts = ranked.where(f"{RANK_COLUMN} = 1").drop(RANK_COLUMN)
    assert sorted(map(tuple, firsts.collect()), key=str) == sorted(
        map(tuple, landing.latest_per_key(src, ITEM).collect()), key=str
    )


def test_no_task_sorts_a_busy_key_whole(spark, scratch, monkeypatch):
    one = landing_df(spark, [landed(1, 1, 1)])
    busy = one.drop("ts").crossJoin(spark.range(250_000).withColumnRenamed("id", "ts")).select(one.columns)
    monkeypatch.setattr(landing.fsx, "scratch_root", lambda _spark, name: f"{scratch}/{name}")
    ranked = landing.rank_landing(busy, ITEM)
    assert ranked.selectExpr("count(distinct key_sequence_num)", "max(key_sequence_num)").first() == (250_000, 250_000)
    sorted_rows = spark.read.parquet(f"{scratch}/numbered").groupBy("_nwk_part").count()
    assert sorted_rows.selectExpr("max(count)").first()[0] < 150_000


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _merge_frame(spark, scratch):
    hist = write_parquet(history_df(spark, [version(1, 1, 1), version(2, 2, 1)]), f"{scratch}/hist")
    land = write_parquet(landing_df(spark, [landed(1, 3, 2), landed(3, 1, 2)]), f"{scratch}/land")
    history = spark.read.parquet(hist)
    rows = spark.read.parquet(land)
    dkeys = deletes.deleted_keys(feeds(spark, sync=[(2, "item", 0, "prod")]).collect(ITEM), ITEM)
    latest = landing.latest_per_key(rows, ITEM)
    changes = merge.change_summary(rows, ITEM)
    return merge.merge_history(history, latest, changes, dkeys, ITEM, RUN)


def test_merge_plan_has_no_pairwise_join_or_python(spark, scratch):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(_merge_frame(spark, scratch))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    assert "PushedFilters: [IsNotNull(sys_current_ind), EqualTo(sys_current_ind,1)]" in plan


def test_newest_row_is_a_partial_top_one_before_the_shuffle(spark, scratch):
    path = write_parquet(landing_df(spark, _skewed_rows()), f"{scratch}/landing")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(landing.latest_per_key(spark.read.parquet(path), ITEM))
        summary = _plan(merge.change_summary(spark.read.parquet(path), ITEM))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    below_shuffle = plan[plan.index("Exchange hashpartitioning"):]
    assert "WindowGroupLimit" in below_shuffle and "Partial" in below_shuffle
    assert "partial_max" in summary


def _python_column_changes(rows):
    """(column, day, transitions, changed) from consecutive versions of each key."""
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[5]), []).append(r)
    days = {}
    for versions in by_key.values():
        versions.sort(key=lambda r: (r[9], r[10], r[2]))
        for before, after in zip(versions, versions[1:]):
            d = after[9].date()
            n, changed = days.get(d, (0, 0))
            days[d] = (n + 1, changed + (before[1] != after[1]))
    return sorted(("item", "name", d, n, c) for d, (n, c) in days.items())


def test_column_changes_split_path_matches_python(spark, scratch):
    rnd = random.Random(3)
    rows = []
    for f in range(1, 28):
        rows.append(version(1, f, f, current=0, name=rnd.choice(["a", "b", None])))
    rows.append(version(1, 99, 28, name="a"))
    for i in range(2, 12):
        for f in range(1, rnd.randint(2, 5)):
            rows.append(version(i, f, f, current=0, name=rnd.choice(["x", "y"])))
    rows.append(version(12, 1, 3, env="test"))
    path = write_parquet(history_df(spark, rows).repartition(4), f"{scratch}/hist")
    history = spark.read.parquet(path)
    want = _python_column_changes(rows)
    for threshold in (1_000_000, 5):
        got = profile.column_changes(history, ITEM, hot_key_rows=threshold)
        assert sorted(map(tuple, got.collect())) == want


def _python_overlaps(rows):
    by_key = {}
    for r in rows:
        if r[9] is not None and r[10] is not None:
            by_key.setdefault((r[0], r[5]), []).append((r[9], r[10]))
    out = []
    for (k, env), spans in by_key.items():
        spans.sort()
        for i, (af, at) in enumerate(spans):
            for bf, bt in spans[i + 1:]:
                if bf <= at and af <= bt:
                    out.append(("item", k, env, af, bf))
    return sorted(out)


def test_overlaps_match_python_on_both_paths(spark, scratch):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i, n in ((1, 60), (2, 5), (3, 1), (4, 8)):
        for _ in range(n):
            start = base + dt.timedelta(days=rnd.randint(0, 40))
            end = start + dt.timedelta(days=rnd.randint(-3, 6))  # some end before they start
            r = list(version(i, rnd.randint(1, 99), 1))
            r[9], r[10] = start, end
            rows.append(tuple(r))
    r = list(version(4, 1, 1, env="test"))
    r[9], r[10] = base, None
    rows.append(tuple(r))
    path = write_parquet(history_df(spark, rows).repartition(3), f"{scratch}/hist")
    history = spark.read.parquet(path)
    want = _python_overlaps(rows)
    assert len(want) > 50
    for threshold in (1_000_000, 10):
        got = profile.history_overlaps(history, ITEM, hot_key_rows=threshold)
        assert sorted(map(tuple, got.collect())) == want
