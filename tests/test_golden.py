"""The golden case: every branch and label of one load, worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from builders import END, ITEM, OPEN, RUN, feeds, history_df, landed, landing_df, version, write_parquet
from histloom.operators import deletes
from histloom.plans.load import load_history
from histloom.sources.store import HistoryStore

HISTORY = [
    version(1, 10, 2),
    version(2, 10, 2),
    version(3, 10, 2),
    version(4, 10, 2),
    version(5, 10, 2),
    version(6, 10, 2),
    version(7, 10, 2),
    version(8, 9, 1, current=0),
    version(8, 10, 2),
    version(2, 10, 2, env="test"),
    version(6, 10, 2, env="test"),
]

LANDING = [
    landed(2, 11, 3),
    landed(3, 10, 3),
    landed(4, 9, 1),
    landed(5, 11, 3),
    landed(5, 12, 4),
    landed(7, 11, 3),
    landed(9, 1, 3),
    landed(10, 1, 4),
]

LOOKUP = [(100, "item", "prod"), (100, "other", "test"), (200, "other", "prod")]
FEED = [(6, 100, "prod"), (6, 100, "test"), (1, 200, "prod")]
SYNC = [(6, "item", 0, "prod"), (7, "item", 0, "prod"), (10, "item", 0, "prod"), (8, "item", 1, "prod"), (1, "other", 0, "prod")]


@pytest.fixture()
def golden(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/store")
    store.adopt_history(ITEM, write_parquet(history_df(spark, HISTORY), f"{scratch}/hist"))
    land = write_parquet(landing_df(spark, LANDING), f"{scratch}/landing")
    source = store.landing(ITEM, land)
    f = feeds(spark, FEED, LOOKUP, SYNC)
    return store, source, f


def test_deleted_keys(spark):
    f = feeds(spark, FEED, LOOKUP, SYNC)
    d = sorted(tuple(r) for r in f.collect(ITEM).collect())
    assert d == [(6, "prod"), (6, "prod"), (7, "prod"), (10, "prod")]
    assert deletes.deleted_keys(f.collect(ITEM), ITEM).count() == 3


def test_golden_load(spark, golden):
    store, source, f = golden
    result = load_history(spark, store, ITEM, source, f, RUN)
    assert result.status == "published"
    after = store.read_history(ITEM).collect()
    assert len(after) == 14
    assert sum(r.sys_current_ind for r in after) == 9
    by = Counter(
        (r.sys_updated_by, r.sys_current_ind, r.sys_source_deleted_ind) for r in after
    )
    assert by[("CTAS Insert", 1, 0)] == 9  # six carried plus three inserted
    assert by[("CTAS Update", 0, 0)] == 3  # two expired plus the closed row
    assert by[("CTAS Delete", 0, 1)] == 2
    rows = {(r.id, r.sys_environment_name, r.ts, r.sys_current_ind): r for r in after}
    for key in [(2, "prod", 11, 1), (5, "prod", 12, 1), (9, "prod", 1, 1)]:
        r = rows[key]
        assert str(r.sys_effective_from_dt) == "2024-02-01 00:00:00"
        assert r.sys_effective_to_dt == OPEN
        assert r.sys_inserted_by == f"x-{r.sys_file_name}"
    for key in [(2, "prod", 10, 0), (5, "prod", 10, 0), (6, "prod", 10, 0), (7, "prod", 10, 0)]:
        assert rows[key].sys_effective_to_dt == END
    assert rows[(6, "prod", 10, 0)].sys_source_deleted_ind == 1
    assert rows[(6, "test", 10, 1)].sys_updated_by == "CTAS Insert"
    assert (10, "prod", 1, 1) not in rows and (7, "prod", 11, 1) not in rows
    assert source.pending_files() == []


def test_golden_log(spark, golden):
    store, source, f = golden
    load_history(spark, store, ITEM, source, f, RUN)
    log = store.read_log().where("batch_id = 'batch-1'").collect()
    got = sorted((r.dest_file_name, r.count_desc, r.total_rows) for r in log)
    assert got == sorted(
        [
            ("f1", "CTAS No Change", 1),
            ("f3", "CTAS New Row", 2),
            ("f3", "CTAS No Change", 1),
            ("f3", "Duplicate In External Files", 1),
            ("f3", "Deleted From Source", 1),
            ("f4", "CTAS New Row", 1),
            ("f4", "Deleted From Source", 1),
        ]
    )
    r = log[0]
    assert (r.sys_inserted_by, r.parent_pipeline_run_id, str(r.sys_inserted_dt)) == (
        "run-1",
        "parent-1",
        "2024-02-01 00:00:00",
    )


def test_replay_changes_nothing(spark, golden):
    store, source, f = golden
    load_history(spark, store, ITEM, source, f, RUN)
    first = sorted(map(tuple, store.read_history(ITEM).collect()), key=str)
    again = write_parquet(landing_df(spark, LANDING), source.directory + "_again")
    later = RUN.later("batch-2", hours=24)
    load_history(spark, store, ITEM, store.landing(ITEM, again), f, later)
    assert sorted(map(tuple, store.read_history(ITEM).collect()), key=str) == first
    labels = {r.count_desc for r in store.read_log().where("batch_id = 'batch-2'").collect()}
    assert labels <= {"CTAS No Change", "Duplicate In External Files", "Deleted From Source"}
