"""One-key cases of the load rules, including the ones that fail the checks.

After every failure, history and landing must be as they were before.
"""

from __future__ import annotations

import pytest

from builders import ITEM, RUN, feeds, history_df, landed, landing_df, version, write_parquet
from histloom.plans.load import load_history
from histloom.sources.store import HistoryStore
from histloom.spec import CountMismatchError, DuplicateKeyError, MissingHistoryError

DELETE_1 = {"sync": [(1, "item", 0, "prod")]}


class Case:
    def __init__(self, spark, scratch, history, landing, deletes=None, create=False):
        self.spark = spark
        self.store = HistoryStore(spark, f"{scratch}/store")
        if create:
            self.store.create_history(ITEM)
        elif history is not None:
            path = write_parquet(history_df(spark, history), f"{scratch}/hist")
            self.store.adopt_history(ITEM, path)
        self.n = 0
        self.scratch = scratch
        self.feeds = feeds(spark, **(deletes or {}))
        self.source = self.land(landing)

    def land(self, rows):
        self.n += 1
        path = f"{self.scratch}/landing{self.n}"
        if rows:
            write_parquet(landing_df(self.spark, rows), path)
        return self.store.landing(ITEM, path)

    def load(self, source=None, run=RUN):
        return load_history(self.spark, self.store, ITEM, source or self.source, self.feeds, run)

    def history(self):
        return sorted(
            (r.id, r.sys_environment_name, r.ts, r.sys_file_name, r.sys_current_ind, r.sys_source_deleted_ind)
            for r in self.store.read_history(ITEM).collect()
        )

    def log(self, batch="batch-1"):
        return sorted(
            (r.dest_file_name, r.count_desc, r.total_rows)
            for r in self.store.read_log().where(f"batch_id = '{batch}'").collect()
        )

    def fails(self, error):
        before, pending = self.history(), self.source.pending_files()
        with pytest.raises(error):
            self.load()
        assert self.history() == before
        assert self.source.pending_files() == pending


def test_e1_new_token_same_payload_is_a_version(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2)], [landed(1, 11, 3, name="1-f2")])
    c.load()
    assert c.history() == [(1, "prod", 10, "f2", 0, 0), (1, "prod", 11, "f3", 1, 0)]


def test_e2_change_in_equally_old_file_is_ignored(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2)], [landed(1, 11, 2)])
    c.load()
    assert c.history() == [(1, "prod", 10, "f2", 1, 0)]
    assert c.log() == [("f2", "CTAS No Change", 1)]


def test_e3_ignored_repeat_does_not_advance_file_time(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 1)], [landed(1, 10, 3)])
    c.load()
    assert c.history() == [(1, "prod", 10, "f1", 1, 0)]
    c.load(c.land([landed(1, 11, 2)]), RUN.later("batch-2", hours=24))
    assert c.history() == [(1, "prod", 10, "f1", 0, 0), (1, "prod", 11, "f2", 1, 0)]


def test_e4_deleted_key_cannot_return(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2, current=0)], [landed(1, 11, 3)], DELETE_1)
    c.load()
    assert c.history() == [(1, "prod", 10, "f2", 0, 0)]
    assert c.log() == [("f3", "Deleted From Source", 1)]


def test_e5_empty_batch_applies_no_deletes(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2)], [], DELETE_1)
    assert c.load().status == "empty"
    assert c.history() == [(1, "prod", 10, "f2", 1, 0)]
    assert c.log() == []


def test_e6_returning_token_fails_and_log_rows_stay(spark, scratch):
    c = Case(spark, scratch, [version(1, 9, 1, current=0), version(1, 10, 2)], [landed(1, 9, 3), landed(2, 1, 3)])
    c.fails(CountMismatchError)
    assert c.log() == [("f3", "CTAS New Row", 1)]


def test_e7_change_seen_only_at_rank_two_fails(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2)], [landed(1, 11, 3), landed(1, 10, 4)])
    c.fails(CountMismatchError)


def test_e8_replay_of_closed_only_key_fails(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2, current=0)], [landed(1, 10, 3)])
    c.fails(CountMismatchError)


def test_e9_null_key_is_inserted_but_unlabelled(spark, scratch):
    c = Case(spark, scratch, None, [landed(None, 1, 3)], create=True)
    c.fails(CountMismatchError)


def test_e10_null_token_inserts_without_expiring(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2)], [landed(1, None, 3)])
    c.fails(DuplicateKeyError)


def test_e11_null_file_time_inserts_without_expiring(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2)], [landed(1, 11, 3, file_time=None)])
    c.fails(DuplicateKeyError)


def test_e12_other_current_flag_vanishes(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2, current=None)], [landed(2, 1, 3)])
    c.load()
    assert c.history() == [(2, "prod", 1, "f3", 1, 0)]


def test_e13_null_stamp_gets_no_label(spark, scratch):
    c = Case(spark, scratch, [version(1, 10, 2, updated="null")], [landed(1, 10, 3)])
    c.fails(CountMismatchError)


def test_e14_missing_history_is_an_error(spark, scratch):
    c = Case(spark, scratch, None, [landed(1, 1, 3)])
    with pytest.raises(MissingHistoryError, match="The table item_hist does not exist."):
        c.load()
    assert not c.store.history_exists(ITEM)
    assert c.log() == []


def test_e15_tie_on_file_time_keeps_the_larger_token(spark, scratch):
    c = Case(spark, scratch, None, [landed(1, 1, 3), landed(1, 2, 3)], create=True)
    c.load()
    assert c.history() == [(1, "prod", 2, "f3", 1, 0)]
    assert c.log() == [("f3", "CTAS New Row", 1), ("f3", "Duplicate In External Files", 1)]


def test_keys_compare_exactly(spark, scratch):
    rows = [landed(1, 11, 3, env="PROD"), landed(1, 12, 3, env="prod ")]
    c = Case(spark, scratch, [version(1, 10, 2)], rows)
    c.load()
    assert c.history() == [
        (1, "PROD", 11, "f3", 1, 0),
        (1, "prod", 10, "f2", 1, 0),
        (1, "prod ", 12, "f3", 1, 0),
    ]
