"""Loads that keep what they can: broken rows set aside, failing tables passed over, closed versions left alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import ITEM, RUN, feeds, history_df, landed, landing_df, version, write_parquet
from histloom.operators import audit, hot_keys, merge
from histloom.plans.load import load_history
from histloom.plans.nightly import load_tables
from histloom.plans.quarantine import NO_LABEL, TWO_CURRENT, load_good_rows
from histloom.sources import files as fsx
from histloom.sources.store import HistoryStore
from histloom.spec import CountMismatchError, DuplicateKeyError


def state(store, spec=ITEM):
    return sorted((r.id, r.ts, r.sys_current_ind, r.sys_source_deleted_ind) for r in store.read_history(spec).collect())


def test_broken_rows_are_set_aside_with_a_reason(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/store")
    stored = [version(1, 10, 1), version(2, 20, 1), version(3, 30, 1), version(3, 31, 2, current=0), version(4, 40, 1), version(5, 50, 1), version(6, 60, 2, current=0)]
    store.adopt_history(ITEM, write_parquet(history_df(spark, stored), f"{scratch}/hist"))
    rows = [
        landed(1, 11, 5),  # a plain update
        landed(2, 21, 5), landed(2, None, 6), landed(2, None, 6),  # good, and a row without a token, twice
        landed(None, 1, 5), landed(7, 1, 5, env=None), landed(7, 1, 5, file_time=None),
        landed(3, 31, 5), landed(3, 32, 4),  # goes back to a known token: the old version closes and no new one opens
        landed(5, 51, 4), landed(5, 50, 5),  # the newest row is unchanged, an older one is not
        landed(6, 60, 3),  # only closed versions and no delete
        landed(8, 80, 5),  # a new key
    ]
    write_parquet(landing_df(spark, rows), f"{scratch}/in/a.parquet")
    source = store.landing(ITEM, f"{scratch}/in")
    deletes = feeds(spark, sync=[(4, "item", 0, "prod")])
    assert load_good_rows(spark, store, ITEM, source, deletes, RUN).status == "published"
    assert state(store) == [(1, 10, 0, 0), (1, 11, 1, 0), (2, 20, 0, 0), (2, 21, 1, 0), (3, 30, 1, 0), (3, 31, 0, 0), (4, 40, 0, 1), (5, 50, 1, 0), (6, 60, 0, 0), (8, 80, 1, 0)]
    aside = sorted(((r.id or 0, r.ts or 0, r.reason) for r in store.read_quarantine(ITEM).collect()))
    assert aside == [(0, 1, "null key"), (2, 0, "null ts"), (2, 0, "null ts"), (3, 31, NO_LABEL), (3, 32, NO_LABEL), (5, 50, NO_LABEL), (5, 51, NO_LABEL), (6, 60, NO_LABEL),
                     (7, 1, "null environment"), (7, 1, "null file time")]
    assert source.pending_files() == [] and store.read_log().agg(F.sum("total_rows")).first()[0] == len(rows) - len(aside)
    assert load_good_rows(spark, store, ITEM, source, deletes, RUN).status == "already published"


def test_faulty_history_still_fails(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/store")
    store.adopt_history(ITEM, write_parquet(history_df(spark, [version(1, 10, 1), version(1, 11, 2), version(2, 20, 1)]), f"{scratch}/hist"))
    write_parquet(landing_df(spark, [landed(1, 12, 1), landed(2, 21, 5)]), f"{scratch}/in/a.parquet")
    source, before = store.landing(ITEM, f"{scratch}/in"), state(store)
    with pytest.raises(DuplicateKeyError):
        load_good_rows(spark, store, ITEM, source, feeds(spark), RUN)
    assert state(store) == before and len(source.pending_files()) == 1
    assert [(r.id, r.reason) for r in store.read_quarantine(ITEM).collect()] == [(1, TWO_CURRENT)]


def test_a_failing_table_does_not_stop_the_others(spark, scratch):
    from dataclasses import replace

    store = HistoryStore(spark, f"{scratch}/store")
    tables = [replace(ITEM, table=name) for name in ("bad", "none", "good", "idle")]
    for spec in tables:
        if spec.table != "none":
            store.adopt_history(spec, write_parquet(history_df(spark, [version(1, 10, 1), version(2, 20, 1)]), f"{scratch}/hist_{spec.table}"))
    write_parquet(landing_df(spark, [landed(1, None, 5), landed(2, 21, 5)]), f"{scratch}/bad/a.parquet")
    write_parquet(landing_df(spark, [landed(1, 11, 5), landed(1, 11, 5), landed(3, 30, 5)]), f"{scratch}/good/a.parquet")
    write_parquet(landing_df(spark, [landed(1, 11, 5)]), f"{scratch}/none/a.parquet")
    none = feeds(spark, sync=[(2, "good", 0, "prod")])
    got = load_tables(spark, store, [(t, store.landing(t, f"{scratch}/{t.table}"), none) for t in tables], RUN).collect()
    assert [tuple(r) for r in got] == [("bad", "duplicate keys", 2, 0, 0, 0), ("none", "missing history", 1, 0, 0, 0), ("good", "loaded", 3, 2, 1, 1), ("idle", "no rows", 0, 0, 0, 0)]
    batches = store.read_log().select("batch_id", "parent_pipeline_run_id").distinct().collect()
    assert sorted(tuple(r) for r in batches) == [("batch-1-bad", "parent-1"), ("batch-1-good", "parent-1")]


def test_closed_versions_are_written_once(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/store")
    store.adopt_history(ITEM, write_parquet(history_df(spark, [version(k, 1, 1) for k in range(6)] + [version(9, 9, 1, current=0)]), f"{scratch}/hist"))

    def files():
        return {f for folder in store.latest_commit(ITEM)["closed"] for f in fsx.list_files(spark, folder)}

    seen: set = set()
    for n in (2, 3, 4):
        rows = landing_df(spark, [landed(0, 1, n), landed(n + 1, n, n)])
        load_history(spark, store, ITEM, rows, feeds(spark), RUN.later(f"b{n}", hours=n))
        assert seen < files()
        seen = files()
    load_history(spark, store, ITEM, landing_df(spark, [landed(1, 1, 6), landed(4, 1, 6, name="again"), landed(4, 8, 7)]), feeds(spark), RUN.later("b5", hours=9))
    assert state(store) == sorted([(k, 1, 1, 0) for k in (0, 1, 2)] + [(3, 1, 0, 0), (3, 2, 1, 0), (4, 1, 0, 0), (4, 3, 0, 0), (4, 8, 1, 0), (5, 1, 0, 0), (5, 4, 1, 0), (9, 9, 0, 0)])
    # a token that only a version closed by an earlier load has is still known, so nothing opens
    with pytest.raises(CountMismatchError):
        load_history(spark, store, ITEM, landing_df(spark, [landed(4, 3, 8)]), feeds(spark), RUN.later("b6", hours=10))


def test_rows_of_a_hot_key_stay_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(hot_keys.join_by_key, "__defaults__", (1000,))
    was = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # one key has almost all rows; ranks are made up
        rows = landing_df(spark, [landed(1, 5, 5), landed(2, 5, 5), landed(None, 5, 5)]).withColumn("n", F.when(F.col("id") == 1, 20_000).otherwise(1))
        rows = rows.withColumn("key_sequence_num", F.explode(F.sequence(F.lit(1), "n"))).drop("n").repartition(8)
        history = history_df(spark, [version(1, 4, 4), version(2, 4, 6), version(1, 3, 3, current=0)])
        keys = spark.createDataFrame([(2, "prod")], "id long, sys_environment_name string")
        flags = audit.current_version_flags(history, ITEM, RUN)
        for kept, want in ((merge.drop_stale_files(rows, history, ITEM), 20_001), (merge.drop_deleted_keys(rows, keys, ITEM), 20_001),
                           (audit.classify_landing(rows, flags, keys, ITEM), 20_002)):
            tasks = kept.where("id = 1").groupBy(F.spark_partition_id()).count().collect()
            assert kept.count() == want and len(tasks) >= 4 and max(r["count"] for r in tasks) < 10_000
    finally:
        for name, value in was.items():
            spark.conf.set(name, value)


def test_files_are_checked_in_one_job_or_by_spark(spark, scratch, monkeypatch):
    from histloom.sources import landing

    paths = [write_parquet(landing_df(spark, [landed(k, 1, 1)]), f"{scratch}/in/{k}") for k in range(5)]
    paths = [f.path for p in paths for f in fsx.list_files(spark, p)]
    spark.sparkContext.setJobGroup("footers", "")
    landing.check_footers(spark, paths, ITEM.landing_schema)
    # one query: a job that deals out the listing and one that reads the footers
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("footers")) <= 2

    def unreached(batches):
        for batch in batches:
            yield batch.assign(column="", problem="unreached")

    # as if only Spark could open the files
    schema = ITEM.landing_schema.add("more", T.IntegerType())
    for reach in (landing._footer_problems, lambda declared: unreached):
        monkeypatch.setattr(landing, "_footer_problems", reach)
        landing.check_footers(spark, paths, ITEM.landing_schema)
        with pytest.raises(landing.SchemaMismatchError, match="more missing"):
            landing.check_footers(spark, paths, schema)


def test_days_of_files(spark, scratch):
    write_parquet(landing_df(spark, [landed(1, 1, 1), landed(1, 2, 3)]), f"{scratch}/in/a b%.parquet")
    write_parquet(landing_df(spark, [landed(1, 1, 1), landed(2, 1, 9, file_time=None)]), f"{scratch}/in/c.parquet")
    source = HistoryStore(spark, f"{scratch}/store").landing(ITEM, f"{scratch}/in")
    days = source.last_days(source.pending_files())
    assert [day for _, day in sorted(days.items())] == [dt.date(2024, 1, 3), None]
