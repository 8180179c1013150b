"""Every merge rule and label on the golden rows, with the expected rows worked out by hand."""

from __future__ import annotations

import pytest

from builders import ITEM, RUN, feeds, history_df, landing_df
from histloom.operators import audit, deletes, landing, merge
from test_golden import FEED, HISTORY, LANDING, LOOKUP, SYNC

EXPECTED = {
    "ranked": [(2, 11, 1), (3, 10, 1), (4, 9, 1), (5, 11, 2), (5, 12, 1), (7, 11, 1), (9, 1, 1), (10, 1, 1)],
    "latest_per_key": [(2, 11), (3, 10), (4, 9), (5, 12), (7, 11), (9, 1), (10, 1)],
    "drop_seen_versions": [(2, 11), (4, 9), (5, 11), (5, 12), (7, 11), (9, 1), (10, 1)],
    "drop_stale_files": [(2, 11), (3, 10), (5, 11), (5, 12), (7, 11), (9, 1), (10, 1)],
    "drop_deleted_keys": [(2, 11), (3, 10), (4, 9), (5, 11), (5, 12), (9, 1)],
    "open_versions": [(2, 11), (5, 12), (9, 1)],
    "unchanged_current": [(1, 10), (2, 10), (3, 10), (4, 10), (6, 10), (8, 10)],
    "expire_updated": [(2, 10), (5, 10)],
    "expire_deleted": [(6, 10), (7, 10)],
    "close_versions": [(2, 10), (5, 10), (6, 10), (7, 10)],
    "qa_new_rows": [(2, "f3"), (5, "f4"), (9, "f3")],
    "qa_no_change": [(3, "f3"), (4, "f1")],
    "qa_duplicates": [(5, "f3")],
    "qa_deleted": [(7, "f3"), (10, "f4")],
    "classify_landing": [(2, "f3", "CTAS New Row"), (3, "f3", "CTAS No Change"), (4, "f1", "CTAS No Change"), (5, "f3", "Duplicate In External Files"),
                         (5, "f4", "CTAS New Row"), (7, "f3", "Deleted From Source"), (9, "f3", "CTAS New Row"), (10, "f4", "Deleted From Source")],
    "unlabelled_rows": [],
    "duplicate_current_keys": [],
}


@pytest.fixture(scope="module")
def results(spark):
    history, land = history_df(spark, HISTORY), landing_df(spark, LANDING)
    dkeys = deletes.deleted_keys(feeds(spark, FEED, LOOKUP, SYNC).collect(ITEM), ITEM)
    ranked, latest, changes = landing.rank_landing(land, ITEM), landing.latest_per_key(land, ITEM), merge.change_summary(land, ITEM)
    merged = merge.merge_history(history, latest, changes, dkeys, ITEM, RUN)
    flags = audit.current_version_flags(merged, ITEM, RUN)
    return {
        "ranked": ranked.select("id", "ts", "key_sequence_num"), "latest_per_key": latest,
        "drop_seen_versions": merge.drop_seen_versions(ranked, history, ITEM),
        "drop_stale_files": merge.drop_stale_files(ranked, history, ITEM),
        "drop_deleted_keys": merge.drop_deleted_keys(ranked, dkeys, ITEM),
        "open_versions": merge.open_versions(latest, history, dkeys, ITEM, RUN),
        "unchanged_current": merge.unchanged_current(history, changes, dkeys, ITEM, RUN),
        "expire_updated": merge.expire_updated(history, changes, dkeys, ITEM, RUN),
        "expire_deleted": merge.expire_deleted(history, dkeys, ITEM, RUN),
        "close_versions": merge.close_versions(history, changes, dkeys, ITEM, RUN),
        "qa_new_rows": audit.qa_new_rows(ranked, flags, ITEM), "qa_no_change": audit.qa_no_change(ranked, flags, ITEM),
        "qa_duplicates": audit.qa_duplicates(ranked, ITEM), "qa_deleted": audit.qa_deleted(ranked, dkeys, ITEM),
        "classify_landing": audit.classify_landing(ranked, flags, dkeys, ITEM),
        "unlabelled_rows": audit.unlabelled_rows(ranked, flags, dkeys, ITEM),
        "duplicate_current_keys": audit.duplicate_current_keys(merged, ITEM),
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(results, name):
    rows = results[name]
    columns = ["id", "ts" if "ts" in rows.columns else "sys_file_name"]
    columns += {"ranked": ["key_sequence_num"], "classify_landing": ["count_desc"]}.get(name, [])
    found = [] if rows.isEmpty() else sorted({tuple(r) for r in rows.select(*columns).collect()})
    assert found == EXPECTED[name]
