"""Every report and load job against its reference SQL, run by DuckDB.

The small folder and the odd folder (NULLs, repeated rows and repeated keys)
are both checked.  Where landed rows tie on key, file time, file and token
but differ in payload, which one ranks first is open; for those queries the
payload columns that such ties can change are left out of the comparison.
"""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from histloom.plans import fin_core as fc
from histloom.plans import jobs, marts, reports
from histloom.spec import DuplicateKeyError

TABLES = ["account_incr", "account_hist", "contact_incr", "contact_hist", "delete_feed", "sync_log", "table_ids", "load_log", "load_runs"]

REPORTS = {n[:-4].lower(): m for m in (marts, reports) for n in dir(m) if n.endswith("_SQL")}
JOBS = sorted(
    n[:-4].lower() for n in dir(jobs) if n.endswith("_SQL") and hasattr(jobs, n[:-4].lower())
)
# Queries whose rows carry the payload of the newest landed row of a key.
TIE_SENSITIVE = {
    "rank_landing", "latest_per_key", "merge_history", "open_versions", "drop_seen_versions",
    "drop_stale_files", "drop_deleted_keys", "unlabelled_rows", "merge_contact_history",
    "load_history", "publish_history", "write_bucketed", "load_history_restart", "load_history_stream",
    "load_history_stream_restart", "stage_table", "initial_load",
}
# Jobs whose result needs the account load to pass its checks.
NEEDS_PUBLISH = {
    "load_history", "clear_landing", "initial_load", "load_history_restart", "load_history_stream",
    "load_history_stream_restart",
}
LOOSE = {c for s in (fc.ACCOUNT, fc.CONTACT) for c in s.payload_columns if c not in (*s.key, s.version)}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, "sf0.001" if request.param == "small" else "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return request.param, os.path.abspath(path), con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _rows(rows, keep):
    out = [tuple(_norm(r[i]) for i in keep) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _compare(name, kind, spark_df, con, sql):
    cols = spark_df.columns
    res = con.execute(sql)
    sql_cols = [c[0] for c in res.description]
    assert cols == sql_cols, f"{name}: columns {cols} != {sql_cols}"
    keep = [i for i, c in enumerate(cols) if not (kind == "odd" and name in TIE_SENSITIVE and c in LOOSE)]
    got = _rows(spark_df.collect(), keep)
    want = _rows(res.fetchall(), keep)
    assert len(got) == len(want), f"{name}: {len(got)} rows != {len(want)}"
    assert got == want, name


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, folder, name):
    kind, path, con = folder
    df = getattr(REPORTS[name], name)(spark, path)
    _compare(name, kind, df, con, getattr(REPORTS[name], name.upper() + "_SQL"))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, folder, name):
    kind, path, con = folder
    if kind == "odd" and name in NEEDS_PUBLISH:
        pytest.skip("the odd folder's account load fails its checks; see test_odd_load_fails_cleanly")
    df = getattr(jobs, name)(spark, path)
    _compare(name, kind, df, con, getattr(jobs, name.upper() + "_SQL"))


def test_approx_keys_within_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    df = reports.approx_keys_per_file(spark, path).collect()
    con = duckdb.connect()
    exact = dict(
        con.execute(
            f"SELECT sys_file_name, count(DISTINCT (account_id, sys_environment_name)) FILTER "
            f"(WHERE account_id IS NOT NULL AND sys_environment_name IS NOT NULL) "
            f"FROM read_parquet('{path}/account_incr.parquet') GROUP BY 1"
        ).fetchall()
    )
    errors = []
    for r in df:
        assert r.approx_keys <= r.total_rows
        e = exact[r.sys_file_name]
        errors.append(abs(r.approx_keys - e) / max(e, 1))
    assert max(errors) <= 0.15
    assert sum(x <= 0.05 for x in errors) >= 0.95 * len(errors)


def test_odd_load_fails_cleanly(spark, data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd folder")
    store, src, outcome = jobs.load_once(spark, path, fc.ACCOUNT, "odd_load", expected=(DuplicateKeyError,))
    assert isinstance(outcome, DuplicateKeyError)
    assert src.pending_files() == [src.pending_files()[0]]
    before = spark.read.parquet(fc.history_path(path, fc.ACCOUNT))
    assert store.read_history(fc.ACCOUNT).exceptAll(before).count() == 0
    assert store.read_log().where("batch_id = 'b-0001'").count() > 0
