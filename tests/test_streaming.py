"""The file-stream loader over several micro-batches, with a stop and a restart.

Three files land in one folder; the stream takes one file per micro-batch, so
each file is one load run.  The end state must equal three loads run one
after another with the same batch ids and clocks, also when the stream is
stopped inside its second micro-batch and restarted from its checkpoint.
"""

from __future__ import annotations

import os
import re
import shutil

import pytest

from builders import ITEM, RUN, feeds, landed, landing_df, write_parquet
from histloom.plans.load import load_history
from histloom.sources.store import HistoryStore
from histloom.streaming.loader import epoch_runs, load_history_stream

DAYS = [
    [landed(1, 1, 1), landed(2, 7, 1), landed(2, 6, 1)],
    [landed(1, 2, 2), landed(1, 3, 2), landed(2, 8, 2), landed(4, 1, 2)],
    [landed(1, 2, 3), landed(3, 1, 3), landed(2, 8, 3)],
]


class Stop(Exception):
    pass


def _land(spark, scratch: str) -> str:
    """One Parquet file per day in one folder, modified in day order."""
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    for k, rows in enumerate(DAYS, start=1):
        tmp = write_parquet(landing_df(spark, rows), os.path.join(scratch, f"part{k}"))
        part = next(p for p in sorted(os.listdir(tmp)) if p.endswith(".parquet"))
        dest = os.path.join(folder, f"day{k}.parquet")
        shutil.copy(os.path.join(tmp, part), dest)
        os.utime(dest, (1_700_000_000 + 100 * k, 1_700_000_000 + 100 * k))
    return folder


def _state(store: HistoryStore):
    return sorted(
        (r.id, r.ts, r.sys_current_ind, r.sys_effective_from_dt, r.sys_effective_to_dt, r.sys_updated_by)
        for r in store.read_history(ITEM).collect()
    )


def _log(store: HistoryStore):
    """Log rows, with batch ids as they are without the stream's own id."""
    return sorted(
        (re.sub(r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", "", r.batch_id), r.dest_file_name, r.count_desc, r.total_rows) for r in store.read_log().collect()
    )


def _stepwise(spark, scratch: str) -> HistoryStore:
    store = HistoryStore(spark, os.path.join(scratch, "stepwise"))
    store.create_history(ITEM)
    runs = epoch_runs(RUN)
    for k, rows in enumerate(DAYS):
        path = write_parquet(landing_df(spark, rows), os.path.join(scratch, f"step{k}"))
        load_history(spark, store, ITEM, store.landing(ITEM, path), feeds(spark), runs(k))
    return store


def _stream(spark, store, folder, checkpoint, on_step=None):
    q = load_history_stream(
        spark, store, ITEM, folder, feeds(spark), checkpoint, epoch_runs(RUN),
        max_files_per_trigger=1, on_step=on_step,
    )
    q.awaitTermination()


def test_stream_equals_one_load_per_file(spark, scratch):
    folder = _land(spark, scratch)
    store = HistoryStore(spark, os.path.join(scratch, "streamed"))
    store.create_history(ITEM)
    _stream(spark, store, folder, os.path.join(scratch, "ckpt"))
    want = _stepwise(spark, scratch)
    assert _state(store) == _state(want)
    assert _log(store) == _log(want)
    assert len({b for b, *_ in _log(store)}) == 3


def test_stream_restart_inside_a_micro_batch(spark, scratch):
    folder = _land(spark, scratch)
    store = HistoryStore(spark, os.path.join(scratch, "streamed"))
    store.create_history(ITEM)
    checkpoint = os.path.join(scratch, "ckpt")
    seen = []

    def stop_in_second_batch(step: str) -> None:
        seen.append(step)
        if step == "logged" and seen.count("logged") == 2:
            raise Stop(step)

    with pytest.raises(Exception):
        _stream(spark, store, folder, checkpoint, on_step=stop_in_second_batch)
    assert len(store.commits(ITEM)) == 2  # the empty history and the first file
    _stream(spark, store, folder, checkpoint)
    want = _stepwise(spark, scratch)
    assert _state(store) == _state(want)
    assert _log(store) == _log(want)
