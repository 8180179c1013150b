"""The check against a full extract on hand-worked rows, and old snapshots after several loads."""

from __future__ import annotations

from builders import ITEM, feeds, history_df, landed, landing_df, version
from histloom.operators import marts
from histloom.plans.load import load_history
from histloom.sources import files as fsx
from histloom.sources.published import PublishedTable
from histloom.sources.store import HistoryStore
from histloom.spec import Run


def test_extract_differences(spark):
    merged = history_df(spark, [version(1, 10, 1), version(2, 10, 1), version(3, 10, 1), version(4, 10, 5), version(5, None, 1)])
    extract = [landed(1, 10, 3), landed(1, 10, 3), landed(2, 11, 3), landed(6, 1, 3), landed(7, 1, 3), landed(5, None, 3), landed(None, 1, 3), landed(3, 10, 2)]
    deleted = spark.createDataFrame([(7, "prod")], "id long, sys_environment_name string")
    found = marts.extract_differences(landing_df(spark, extract), merged, deleted, ITEM, "extract")
    assert {(r.id, r.problem) for r in found.collect()} == {
        (2, "other version"), (3, "not in extract"), (5, "other version"), (6, "not in history")}
    assert found.count() == 4
    assert marts.extract_differences(landing_df(spark, extract), merged, deleted, ITEM, "no such job").isEmpty()


def test_one_snapshot_remains_after_three_loads(spark):
    store = HistoryStore(spark, fsx.scratch_root(spark, "snapshots"))
    store.create_history(ITEM)
    for n in (1, 2, 3):
        run = Run(batch_id=f"b{n}", clock=f"2024-02-0{n} 00:00:00")
        load_history(spark, store, ITEM, landing_df(spark, [landed(n, n, n)]), feeds(spark), run)
        assert store.read_history(ITEM).count() == n
    assert [fsx.exists(spark, c["snapshot"]) for c in store.commits(ITEM)] == [False, False, False, True]


def test_refreshed_rows_keep_their_numbers(spark):
    table = PublishedTable(spark, fsx.scratch_root(spark, "dimension"))

    def refresh(*rows):
        df = spark.createDataFrame(rows, "id long, since int, name string").repartition(3)
        return {(r.id, r.since, r.name): r.number for r in marts.refreshed(table, df, ["id", "since"], "number").collect()}

    assert table.read() is None
    first = refresh((1, 1, "a"), (2, 1, "b"), (2, 5, None), (3, 1, "c"))
    assert sorted(first.values()) == [1, 2, 3, 4]
    second = refresh((1, 1, "new name"), (2, 1, "b"), (2, 6, "b"), (4, 1, None))
    assert second[1, 1, "new name"] == first[1, 1, "a"] and second[2, 1, "b"] == first[2, 1, "b"]
    assert {second[2, 6, "b"], second[4, 1, None]} == {5, 6}
    assert refresh(*second) == second
    # the highest number goes with its row and is not given again
    assert refresh() == {} and refresh((9, 9, "z")) == {(9, 9, "z"): 7}
    assert sum(n.startswith(("rows", "matched", "numbered")) for n in fsx.list_names(spark, table.root)) == 1
