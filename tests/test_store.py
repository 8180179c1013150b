"""Bucket sizing of stored history, loads that keep or change the bucket count, and the
shuffle-free read of bucketed history by the next load."""

from __future__ import annotations

from builders import ITEM, RUN, feeds, history_df, landed, landing_df, version, write_parquet
from histloom.operators import deletes, landing, merge
from histloom.plans.load import load_history
from histloom.sources import store as store_module
from histloom.sources.store import HistoryStore


def _state(store):
    return sorted(
        (r.id, r.ts, r.sys_current_ind, r.sys_effective_to_dt, r.sys_updated_by)
        for r in store.read_history(ITEM).collect()
    )


def _load(spark, store, scratch, rows, n):
    path = write_parquet(landing_df(spark, rows), f"{scratch}/land{n}")
    run = RUN.later(batch_id=f"batch-{n}", hours=n)
    load_history(spark, store, ITEM, store.landing(ITEM, path), feeds(spark), run)


def test_bucket_count_follows_size_and_floor(spark, scratch, monkeypatch):
    hist = write_parquet(history_df(spark, [version(i, 1, 1) for i in range(1, 30)]), f"{scratch}/hist")
    store = HistoryStore(spark, f"{scratch}/store")
    store.adopt_history(ITEM, hist)
    floor = max(ITEM.buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))

    assert store.needs_realign(ITEM)  # adopted history is not bucketed
    _load(spark, store, scratch, [landed(1, 2, 2), landed(40, 1, 2)], 1)
    assert store.latest_commit(ITEM)["buckets"] == floor
    assert not store.needs_realign(ITEM)
    first = _state(store)

    # A small size target asks for more buckets than twice the current count.
    monkeypatch.setattr(store_module, "TARGET_BUCKET_BYTES", 64)
    grown = HistoryStore(spark, store.root)
    assert grown.bucket_count(ITEM) > 2 * floor
    assert grown.needs_realign(ITEM)
    _load(spark, grown, scratch, [landed(2, 2, 3)], 2)
    assert grown.latest_commit(ITEM)["buckets"] > 2 * floor

    monkeypatch.setattr(store_module, "TARGET_BUCKET_BYTES", 1 << 30)
    shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(4 * floor))
    try:
        wider = HistoryStore(spark, store.root)
        assert wider.bucket_count(ITEM) == 4 * floor
        _load(spark, wider, scratch, [landed(3, 2, 4)], 3)
        assert wider.latest_commit(ITEM)["buckets"] == 4 * floor
        final = _state(wider)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)

    assert [r for r in first if r[0] not in (2, 3)] == [r for r in final if r[0] not in (2, 3)]
    assert [r[1:3] for r in final if r[0] in (2, 3)] == [(1, 0), (2, 1), (1, 0), (2, 1)]


def _scans(node, under_exchange=False, out=None):
    """(root paths, whether a shuffle is above) for every file scan in a physical plan."""
    out = [] if out is None else out
    name = node.nodeName()
    shuffled = under_exchange or name.startswith("Exchange")
    if node.getClass().getSimpleName() == "FileSourceScanExec":
        paths = node.relation().location().rootPaths()
        out.append(([str(paths.apply(i)) for i in range(paths.size())], shuffled))
    children = node.children()
    for i in range(children.size()):
        _scans(children.apply(i), shuffled, out)
    return out


def test_second_load_reads_bucketed_history_without_a_shuffle(spark, scratch):
    hist = write_parquet(history_df(spark, [version(i, 1, 1) for i in range(1, 30)]), f"{scratch}/hist")
    store = HistoryStore(spark, f"{scratch}/store")
    store.adopt_history(ITEM, hist)
    _load(spark, store, scratch, [landed(1, 2, 2), landed(40, 1, 2)], 1)
    assert store.is_colocated(ITEM) and not store.needs_realign(ITEM)

    history, closed = store.read_parts(ITEM)
    rows = spark.read.parquet(write_parquet(landing_df(spark, [landed(2, 2, 3), landed(41, 1, 3)]), f"{scratch}/next"))
    latest = landing.latest_per_key(rows, ITEM)
    changes = merge.change_summary(rows, ITEM)
    dkeys = deletes.deleted_keys(feeds(spark).collect(ITEM), ITEM)
    merged = merge.merge_history(history, latest, changes, dkeys, ITEM, RUN.later("batch-2", hours=2), colocated=True, older=closed)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        scans = _scans(merged._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    snapshot = store.latest_commit(ITEM)["snapshot"]
    history_scans = [shuffled for paths, shuffled in scans if any(snapshot.rstrip("/") in p for p in paths)]
    assert history_scans, scans
    assert not any(history_scans), scans


def test_staged_rows_reach_the_merge_without_a_shuffle(spark, scratch, monkeypatch):
    hist = write_parquet(history_df(spark, [version(i, 1, 1) for i in range(1, 30)]), f"{scratch}/hist")
    store = HistoryStore(spark, f"{scratch}/store")
    store.adopt_history(ITEM, hist)
    scans, write = [], store.write_history_work

    def planned(spec, merged, *args, **kwargs):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        scans.extend(_scans(merged.select("*")._jdf.queryExecution().executedPlan()))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        return write(spec, merged, *args, **kwargs)

    monkeypatch.setattr(store, "write_history_work", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _load(spark, store, scratch, [landed(1, 2, 2), landed(40, 1, 2)], 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    staged = [shuffled for paths, shuffled in scans if any(ITEM.work_table("ranked") in p for p in paths)]
    assert staged and not any(staged), scans
