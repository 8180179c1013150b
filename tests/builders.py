"""Small hand-made tables for the tests: an ``item`` table keyed by ``id``.

File ``fN`` has file time 2024-01-0N 00:00:00 and extract run id ``x-fN``;
the source system is ``erp`` and the extract job ``extract``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from histloom.plans.load import DeleteSources
from histloom.spec import HistorySpec, Run

ITEM = HistorySpec(
    table="item",
    key=("id",),
    payload=(
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.LongType()),
    ),
    buckets=8,
)

OPEN = dt.datetime(9999, 12, 31)
CLOCK = "2024-02-01 00:00:00"
RUN = Run(batch_id="batch-1", clock=CLOCK, pipeline_run_id="run-1", parent_pipeline_run_id="parent-1")
END = dt.datetime(2024, 1, 31, 23, 59, 59, 995680)


def fdt(n: int | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2024, 1, n)


def landed(i, ts, f, env="prod", name=None, file_time="same"):
    """A landing row of key ``i`` with token ``ts`` from file ``f``."""
    when = fdt(f) if file_time == "same" else file_time
    return (
        i,
        name if name is not None else f"{i}-f{f}",
        ts,
        f"f{f}",
        when,
        env,
        "erp",
        "item",
        "extract",
        f"x-f{f}",
    )


def version(i, ts, f, env="prod", current=1, updated=None, name=None, closed_by=None):
    """A history row of key ``i``; current rows are open, closed ones ended the day after."""
    t = fdt(f)
    if current != 0:
        to, upd_dt, upd_by = OPEN, t, "CTAS Insert"
    else:
        to = t + dt.timedelta(days=1) - dt.timedelta(microseconds=4320)
        upd_dt, upd_by = t + dt.timedelta(days=1), closed_by or "CTAS Update"
    deleted = 1 if closed_by == "CTAS Delete" else 0
    if updated == "null":
        upd_dt = None
    elif updated is not None:
        upd_dt = updated
    return (
        i,
        name if name is not None else f"{i}-f{f}",
        ts,
        f"f{f}",
        t,
        env,
        "erp",
        "item",
        "extract",
        t,
        to,
        current,
        deleted,
        t,
        f"x-f{f}",
        upd_dt,
        upd_by,
    )


def landing_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ITEM.landing_schema)


def history_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ITEM.history_schema)


FEED = "record_key bigint, table_id int, sys_environment_name string"
LOOKUP = "table_id int, table_name string, sys_environment_name string"
SYNC = "record_key bigint, table_name string, event_type int, sys_environment_name string"


def feeds(spark: SparkSession, feed=(), lookup=(), sync=()) -> DeleteSources:
    return DeleteSources(
        spark.createDataFrame(list(feed), FEED),
        spark.createDataFrame(list(lookup), LOOKUP),
        spark.createDataFrame(list(sync), SYNC),
    )


def write_parquet(df: DataFrame, path: str) -> str:
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path
