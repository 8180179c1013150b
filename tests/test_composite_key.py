"""A table keyed by two columns, loaded end to end without delete feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from builders import RUN, write_parquet
from histloom.plans.load import DeleteSources, load_history
from histloom.sources.store import HistoryStore
from histloom.spec import HistorySpec

BRANCH = HistorySpec(
    table="branch",
    key=("region", "code"),
    payload=(
        T.StructField("region", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.LongType()),
    ),
    buckets=8,
)
OPEN = dt.datetime(9999, 12, 31)


def _when(f: int) -> dt.datetime:
    return dt.datetime(2024, 1, f)


def _landed(region, code, ts, f):
    return (region, code, f"{region}-{code}-{ts}", ts, f"f{f}", _when(f), "prod", "erp", "branch", "extract", f"x-f{f}")


def _version(region, code, ts, f):
    t = _when(f)
    return (
        region, code, f"{region}-{code}-{ts}", ts, f"f{f}", t, "prod", "erp", "branch", "extract",
        t, OPEN, 1, 0, t, f"x-f{f}", t, "CTAS Insert",
    )


def _store(spark, scratch):
    hist = [_version("r1", "c1", 1, 1), _version("r1", "c2", 1, 1), _version("r2", "c1", 5, 1)]
    path = write_parquet(spark.createDataFrame(hist, BRANCH.history_schema), f"{scratch}/hist")
    store = HistoryStore(spark, f"{scratch}/store")
    store.adopt_history(BRANCH, path)
    return store


LANDING = [
    _landed("r1", "c1", 2, 2),
    _landed("r1", "c1", 3, 1),
    _landed("r1", "c2", 1, 2),
    _landed("r2", "c2", 1, 2),
]


def test_two_column_key_load(spark, scratch):
    store = _store(spark, scratch)
    land = write_parquet(spark.createDataFrame(LANDING, BRANCH.landing_schema), f"{scratch}/land")
    result = load_history(spark, store, BRANCH, store.landing(BRANCH, land), DeleteSources(), RUN)
    assert result.status == "published"
    got = sorted(
        (r.region, r.code, r.ts, r.sys_current_ind, r.sys_updated_by)
        for r in store.read_history(BRANCH).collect()
    )
    assert got == [
        ("r1", "c1", 1, 0, "CTAS Update"),
        ("r1", "c1", 2, 1, "CTAS Insert"),
        ("r1", "c2", 1, 1, "CTAS Insert"),
        ("r2", "c1", 5, 1, "CTAS Insert"),
        ("r2", "c2", 1, 1, "CTAS Insert"),
    ]
    log = sorted(
        (r.dest_file_name, r.count_desc, r.total_rows)
        for r in store.read_log().where(f"batch_id = '{RUN.batch_id}'").collect()
    )
    assert log == [
        ("f1", "Duplicate In External Files", 1),
        ("f2", "CTAS New Row", 2),
        ("f2", "CTAS No Change", 1),
    ]


def test_delete_feeds_need_a_single_key_column(spark, scratch):
    empty = spark.createDataFrame([], "record_key bigint, table_id int, sys_environment_name string")
    lookup = spark.createDataFrame([], "table_id int, table_name string, sys_environment_name string")
    sync = spark.createDataFrame([], "record_key bigint, table_name string, event_type int, sys_environment_name string")
    with pytest.raises(ValueError):
        DeleteSources(empty, lookup, sync).collect(BRANCH)
