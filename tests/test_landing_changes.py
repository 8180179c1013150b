"""Large keys, landing stored as folders, and files that land between two attempts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import ITEM, RUN, feeds, landed, landing_df, write_parquet
from histloom.operators.landing import number_within_key
from histloom.sources.landing import read_landing
from histloom.sources.store import HistoryStore
from histloom.spec import SchemaMismatchError
from histloom.streaming.loader import epoch_runs, load_history_stream


def test_many_large_keys_keep_every_number(spark, scratch):
    rows = spark.range(0, 300_000, numPartitions=12).selectExpr("id % 20 as k", "cast(hash(id) as long) as v", "id", "repeat('x', 30) as wide")
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    out = number_within_key(rows, ["k"], [F.col("v").desc(), F.col("id").asc()], "n", hot_key_rows=5000)
    out.write.parquet(f"{scratch}/out")
    got = spark.read.parquet(f"{scratch}/out").groupBy("k").agg(
        F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"), F.min("n").alias("low"), F.max("n").alias("high"), F.min_by("v", "n").alias("first"), F.max("v").alias("most"))
    for r in got.collect():
        assert (r.rows, r.numbers, r.low, r.high, r.first) == (15_000, 15_000, 1, 15_000, r.most)


def state(store):
    return sorted((r.id, r.ts, r.sys_current_ind) for r in store.read_history(ITEM).collect())


def test_new_checkpoint_loads_new_files(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/store")
    store.create_history(ITEM)
    for k in (1, 2):
        write_parquet(landing_df(spark, [landed(k, 1, k)]), f"{scratch}/in{k}/x.parquet")
        load_history_stream(spark, store, ITEM, f"{scratch}/in{k}/x.parquet", feeds(spark), f"{scratch}/ckpt{k}", epoch_runs(RUN)).awaitTermination()
    assert state(store) == [(1, 1, 1), (2, 1, 1)]
