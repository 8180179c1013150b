"""Warehouse tables and delivery checks over a ``fin_core`` data folder.

Each job takes ``(spark, data_dir)``.  The constant after a job is DuckDB SQL that
states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.operators import deletes, marts, monitoring, timelines
from histloom.plans import fin_core as fc
from histloom.plans.jobs import open_store
from histloom.plans.reports import inputs
from histloom.sources.published import PublishedTable
from histloom.spec import Run

ACCOUNT, CONTACT = fc.ACCOUNT, fc.CONTACT

ATTRIBUTES = ["account_name", "account_type", "status", "branch_code"]
OWNER_COLUMNS = ["first_name", "last_name", "email", "country_code"]
FULL_EXTRACT_JOB = "acct_extract_full"
FIRST_MONTH, MONTHS = "2025-02-01", 12
ROLL_BACK_TO = "2025-12-01 00:00:00"


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account dimension: a new row only where a descriptive attribute changes."""
    return marts.dimension(fc.history(spark, data_dir, ACCOUNT), ACCOUNT, ATTRIBUTES)


ACCOUNT_DIMENSION_SQL = """
WITH before AS (
  SELECT *, lag({'n': account_name, 't': account_type, 's': status, 'b': branch_code}) OVER k AS old,
         lag(sys_effective_to_dt) OVER k AS old_end
  FROM account_hist WINDOW k AS (PARTITION BY account_id, sys_environment_name ORDER BY sys_effective_from_dt)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE old_end IS NULL OR sys_effective_from_dt > old_end + INTERVAL 4320 MICROSECOND
             OR account_name IS DISTINCT FROM old.n OR account_type IS DISTINCT FROM old.t
             OR status IS DISTINCT FROM old.s OR branch_code IS DISTINCT FROM old.b)
           OVER (PARTITION BY account_id, sys_environment_name ORDER BY sys_effective_from_dt) AS run
  FROM before)
SELECT account_id, sys_environment_name, any_value(account_name) AS account_name, any_value(account_type) AS account_type,
       any_value(status) AS status, any_value(branch_code) AS branch_code, min(sys_effective_from_dt) AS valid_from,
       arg_max(sys_effective_to_dt, sys_effective_from_dt) AS valid_to,
       arg_max(sys_current_ind, sys_effective_from_dt) = 1 AS is_current,
       arg_max(sys_source_deleted_ind, sys_effective_from_dt) = 1 AS is_deleted, count(*) AS n_versions
FROM numbered GROUP BY account_id, sys_environment_name, run
"""


def refresh_account_dimension(table: PublishedTable, history: DataFrame) -> DataFrame:
    """Brings the stored account dimension up to date with ``history``; each row keeps its ``dimension_key``."""
    return marts.refreshed(table, marts.dimension(history, ACCOUNT, ATTRIBUTES), [*ACCOUNT.entity_key, "valid_from"])


def account_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account version with its owner's details as they were known at each moment."""
    accounts = fc.history(spark, data_dir, ACCOUNT).select(
        *ACCOUNT.entity_key, marts.FROM, marts.TO, "account_name", "status", "owner_contact_id")
    on = {"owner_contact_id": "contact_id", ACCOUNT.environment: CONTACT.environment}
    pieces = marts.with_details_over_time(accounts, fc.history(spark, data_dir, CONTACT), on, OWNER_COLUMNS)
    return pieces.withColumnRenamed(marts.FROM, "account_from").select(
        *ACCOUNT.entity_key, "account_from", "valid_from", "valid_to", "account_name", "status", "owner_contact_id", *OWNER_COLUMNS)


ACCOUNT_OWNER_HISTORY_SQL = """
WITH a AS (SELECT account_id, sys_environment_name AS env, sys_effective_from_dt AS f, sys_effective_to_dt AS t,
                  account_name, status, owner_contact_id FROM account_hist),
o AS (SELECT contact_id, sys_environment_name AS env, sys_effective_from_dt AS f, first_name, last_name, email, country_code
      FROM contact_hist),
p AS (SELECT a.*, a.f AS piece FROM a
      UNION SELECT a.*, o.f FROM a JOIN o ON o.contact_id = a.owner_contact_id AND o.env = a.env AND o.f > a.f AND o.f <= a.t),
q AS (SELECT *, lead(piece) OVER (PARTITION BY account_id, env, f ORDER BY piece) AS next_piece FROM p)
SELECT q.account_id, q.env AS sys_environment_name, q.f AS account_from, q.piece AS valid_from,
       coalesce(q.next_piece - INTERVAL 1 MICROSECOND, q.t) AS valid_to, q.account_name, q.status, q.owner_contact_id,
       o.first_name, o.last_name, o.email, o.country_code
FROM q ASOF LEFT JOIN o ON o.contact_id = q.owner_contact_id AND o.env = q.env AND q.piece >= o.f
"""


def monthly_balance_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open accounts and their balances per branch and currency at the start of each month of a year."""
    return marts.monthly_balances(fc.history(spark, data_dir, ACCOUNT), ACCOUNT, FIRST_MONTH, MONTHS)


MONTHLY_BALANCE_FACTS_SQL = """
SELECT m.snapshot_dt, sys_environment_name, branch_code, currency, count(DISTINCT account_id) AS n_accounts,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance
FROM account_hist JOIN (
  SELECT unnest(generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS snapshot_dt) m
  ON m.snapshot_dt BETWEEN sys_effective_from_dt AND sys_effective_to_dt
GROUP BY ALL
"""


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account changes in the sync log that no extract file ever brought, to extract them again."""
    dkeys = deletes.deleted_keys(fc.feeds(spark, data_dir).collect(ACCOUNT), ACCOUNT)
    return marts.missed_changes(
        fc.sync_log(spark, data_dir), fc.landing(spark, data_dir, ACCOUNT), fc.history(spark, data_dir, ACCOUNT), dkeys, ACCOUNT)


MISSED_CHANGES_SQL = """
WITH f AS (SELECT account_id, sys_environment_name, sys_file_dt FROM account_incr
           UNION ALL SELECT account_id, sys_environment_name, sys_file_dt FROM account_hist),
d AS (SELECT f.record_key, f.sys_environment_name FROM delete_feed f JOIN table_ids USING (table_id, sys_environment_name)
      WHERE table_name = 'account'
      UNION SELECT record_key, sys_environment_name FROM sync_log WHERE table_name = 'account' AND event_type = 0)
SELECT s.sync_id, s.record_key, s.sys_environment_name, s.event_type, s.event_dt, max(f.sys_file_dt) AS last_file_dt
FROM sync_log s LEFT JOIN f ON f.account_id = s.record_key AND f.sys_environment_name = s.sys_environment_name
WHERE s.table_name = 'account' AND s.event_type IN (1, 2) AND s.event_dt <= (SELECT max(sys_file_dt) FROM account_incr)
  AND (s.record_key, s.sys_environment_name) NOT IN (SELECT (record_key, sys_environment_name) FROM d)
GROUP BY s.sync_id, s.record_key, s.sys_environment_name, s.event_type, s.event_dt
HAVING max(f.sys_file_dt) IS NULL OR max(f.sys_file_dt) < s.event_dt
"""


def full_extract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account keys whose loaded version disagrees with the latest full extract."""
    i = inputs(spark, data_dir, ACCOUNT)
    return marts.extract_differences(i.landing, i.merged(), i.dkeys, ACCOUNT, FULL_EXTRACT_JOB)


def load_duration_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run: rows landed, versions opened and closed and the time it took."""
    histories = {s.table: fc.history(spark, data_dir, s) for s in (ACCOUNT, CONTACT)}
    return marts.load_durations(fc.load_log(spark, data_dir), fc.load_runs(spark, data_dir), histories)


LOAD_DURATION_LOG_SQL = """
WITH h AS (SELECT 'account' AS t, sys_effective_from_dt AS f, sys_current_ind AS c, sys_updated_dt AS u FROM account_hist
           UNION ALL SELECT 'contact', sys_effective_from_dt, sys_current_ind, sys_updated_dt FROM contact_hist),
opened AS (SELECT t, f AS at, count(*) AS n FROM h GROUP BY ALL),
closed AS (SELECT t, u AS at, count(*) AS n FROM h WHERE c = 0 GROUP BY ALL),
r AS (SELECT pipeline_run_id, table_name, min(started_dt) AS s, max(ended_dt) AS e FROM load_runs GROUP BY ALL),
l AS (SELECT batch_id, table_name, sys_inserted_dt, sys_inserted_by, CAST(sum(total_rows) AS BIGINT) AS n FROM load_log GROUP BY ALL)
SELECT l.batch_id, l.table_name, l.sys_inserted_dt AS run_clock, l.sys_inserted_by AS pipeline_run_id, l.n AS rows_landed,
       CASE WHEN l.table_name IN ('account', 'contact') THEN coalesce(opened.n, 0) END AS versions_opened,
       CASE WHEN l.table_name IN ('account', 'contact') THEN coalesce(closed.n, 0) END AS versions_closed,
       r.s AS started_dt, r.e AS ended_dt, date_diff('microsecond', r.s, r.e) / 1e6 AS run_seconds
FROM l LEFT JOIN opened ON opened.t = l.table_name AND opened.at = l.sys_inserted_dt
LEFT JOIN closed ON closed.t = l.table_name AND closed.at = l.sys_inserted_dt
LEFT JOIN r ON r.pipeline_run_id = l.sys_inserted_by AND r.table_name = l.table_name
"""


def roll_back_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account history without the loads after a given time, published in one switch and read back."""
    store = open_store(spark, data_dir, "roll_back_loads", ACCOUNT)
    run = Run(batch_id="roll-back", clock=ROLL_BACK_TO)
    folder = store.attempt_dir(ACCOUNT, run.batch_id)
    store.write_history_work(ACCOUNT, marts.rolled_back(store.read_history(ACCOUNT), ACCOUNT, ROLL_BACK_TO), folder, realign=True)
    store.publish(ACCOUNT, folder, run, [])
    store.drop_work_tables(ACCOUNT)
    return store.read_history(ACCOUNT)


ROLL_BACK_LOADS_SQL = f"""
SELECT * REPLACE (
  CASE WHEN sys_updated_dt > TIMESTAMP '{ROLL_BACK_TO}' THEN TIMESTAMP '9999-12-31' ELSE sys_effective_to_dt END AS sys_effective_to_dt,
  CASE WHEN sys_updated_dt > TIMESTAMP '{ROLL_BACK_TO}' THEN 1 ELSE sys_current_ind END AS sys_current_ind,
  CASE WHEN sys_updated_dt > TIMESTAMP '{ROLL_BACK_TO}' THEN 0 ELSE sys_source_deleted_ind END AS sys_source_deleted_ind,
  CASE WHEN sys_updated_dt > TIMESTAMP '{ROLL_BACK_TO}' THEN 'CTAS Insert' ELSE sys_updated_by END AS sys_updated_by,
  CASE WHEN sys_updated_dt > TIMESTAMP '{ROLL_BACK_TO}' THEN sys_effective_from_dt ELSE sys_updated_dt END AS sys_updated_dt)
FROM account_hist WHERE sys_effective_from_dt <= TIMESTAMP '{ROLL_BACK_TO}'
"""


EVENT_DETAILS = ["ts", "status", "branch_code", "currency", "balance"]


def account_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account event of the sync log with the account's details as the history held them at that moment."""
    events = fc.sync_log(spark, data_dir).where(F.col("table_name") == ACCOUNT.table).withColumnRenamed("record_key", ACCOUNT.primary_key)
    columns = [*EVENT_DETAILS, marts.TO, "sys_source_deleted_ind"]
    facts = timelines.with_last_version(events, fc.history(spark, data_dir, ACCOUNT), ACCOUNT.entity_key, "event_dt", columns)
    gone = (F.col("version.sys_source_deleted_ind") == 1) & (F.col(f"version.{marts.TO}") < F.col("event_dt"))
    return facts.select("sync_id", *ACCOUNT.entity_key, "event_type", "event_dt", F.col(f"version.{marts.FROM}").alias("version_from"),
                        *(F.col(f"version.{c}").alias(c) for c in EVENT_DETAILS), F.coalesce(gone, F.lit(False)).alias("after_delete"))


ACCOUNT_EVENT_FACTS_SQL = """
SELECT s.sync_id, s.record_key AS account_id, s.sys_environment_name, s.event_type, s.event_dt, h.sys_effective_from_dt AS version_from,
       h.ts, h.status, h.branch_code, h.currency, h.balance,
       coalesce(h.sys_source_deleted_ind = 1 AND h.sys_effective_to_dt < s.event_dt, false) AS after_delete
FROM (SELECT * FROM sync_log WHERE table_name = 'account') s ASOF LEFT JOIN account_hist h
  ON h.account_id = s.record_key AND h.sys_environment_name = s.sys_environment_name AND s.event_dt >= h.sys_effective_from_dt
"""


def owner_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which an account named an owner whom the contact history did not hold."""
    on = {"owner_contact_id": CONTACT.primary_key, ACCOUNT.environment: CONTACT.environment}
    gaps = timelines.unheld_references(fc.history(spark, data_dir, ACCOUNT), fc.history(spark, data_dir, CONTACT), ACCOUNT.entity_key, on)
    return gaps.select(*ACCOUNT.entity_key, "owner_contact_id", "missing_from", "missing_to", F.col("known").alias("owner_known"))


OWNER_GAPS_SQL = """
WITH v AS (
  SELECT account_id AS k, sys_environment_name AS e, owner_contact_id AS x, sys_effective_from_dt AS f,
         sys_effective_to_dt + CASE WHEN sys_current_ind = 0 THEN INTERVAL 4320 MICROSECOND ELSE INTERVAL 0 SECOND END AS t
  FROM account_hist WHERE owner_contact_id IS NOT NULL),
c AS (
  SELECT contact_id AS x, sys_environment_name AS e, sys_effective_from_dt AS f,
         sys_effective_to_dt + CASE WHEN sys_current_ind = 0 THEN INTERVAL 4320 MICROSECOND ELSE INTERVAL 0 SECOND END AS t
  FROM contact_hist),
p AS (SELECT k, e, x, f AS moment FROM v UNION SELECT k, e, x, t FROM v
      UNION SELECT v.k, v.e, v.x, unnest([c.f, c.t]) FROM v JOIN c USING (x, e)),
s AS (SELECT *, lead(moment) OVER (PARTITION BY k, e, x ORDER BY moment) AS upto FROM p),
m AS (SELECT *, EXISTS (FROM v WHERE v.k = s.k AND v.e = s.e AND v.x = s.x AND v.f <= s.moment AND s.moment < v.t)
            AND NOT EXISTS (FROM c WHERE c.x = s.x AND c.e = s.e AND c.f <= s.moment AND s.moment < c.t) AS missing FROM s WHERE upto IS NOT NULL),
r AS (SELECT *, count(*) FILTER (WHERE NOT missing) OVER (PARTITION BY k, e, x ORDER BY moment) AS run FROM m)
SELECT k AS account_id, e AS sys_environment_name, x AS owner_contact_id, min(moment) AS missing_from, max(upto) AS missing_to,
       (x, e) IN (SELECT (x, e) FROM c) AS owner_known
FROM r WHERE missing GROUP BY k, e, x, run
"""


SOURCE_DETAILS = ["status", "branch_code", "currency", "balance"]


def account_source_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account history by source time, rebuilt from every stored and landed row and all dated deletes."""
    columns = [*ACCOUNT.entity_key, ACCOUNT.version, ACCOUNT.file_dt, ACCOUNT.file_name, *SOURCE_DETAILS]
    states = fc.history(spark, data_dir, ACCOUNT).select(*columns).unionByName(fc.landing(spark, data_dir, ACCOUNT).select(*columns))
    feeds = fc.feeds(spark, data_dir)
    gone = deletes.dated_deletes(feeds.feed, feeds.lookup, feeds.sync_log, ACCOUNT)
    return timelines.by_source_time(states, gone, ACCOUNT, SOURCE_DETAILS)


ACCOUNT_SOURCE_HISTORY_SQL = """
WITH a AS (
  SELECT account_id, sys_environment_name, sys_file_dt AS f, ts, status, branch_code, currency, balance,
         row_number() OVER (PARTITION BY account_id, sys_environment_name, sys_file_dt ORDER BY sys_file_name DESC NULLS LAST, ts DESC,
           status DESC NULLS LAST, branch_code DESC NULLS LAST, currency DESC NULLS LAST, balance DESC NULLS LAST) AS n
  FROM (SELECT account_id, sys_environment_name, sys_file_name, sys_file_dt, ts, status, branch_code, currency, balance FROM account_hist
        UNION ALL SELECT account_id, sys_environment_name, sys_file_name, sys_file_dt, ts, status, branch_code, currency, balance FROM account_incr)
  WHERE account_id IS NOT NULL AND ts IS NOT NULL AND sys_file_dt IS NOT NULL),
d AS (SELECT f.record_key AS account_id, f.sys_environment_name, f.deleted_dt AS g
      FROM delete_feed f JOIN table_ids USING (table_id, sys_environment_name) WHERE table_name = 'account'
      UNION SELECT record_key, sys_environment_name, event_dt FROM sync_log WHERE table_name = 'account' AND event_type = 0),
s AS (SELECT * EXCLUDE (n), lead(f) OVER (PARTITION BY account_id, sys_environment_name ORDER BY f) AS u FROM a WHERE n = 1),
w AS (SELECT s.*, d.g FROM s ASOF LEFT JOIN d
      ON d.account_id = s.account_id AND d.sys_environment_name = s.sys_environment_name AND s.f < d.g),
e AS (SELECT *, coalesce(g <= coalesce(u, TIMESTAMP '9999-12-31'), false) AS gone FROM w),
r AS (SELECT *, lag(ts) OVER k IS DISTINCT FROM ts OR lag(gone) OVER k AS starts FROM e
      WINDOW k AS (PARTITION BY account_id, sys_environment_name ORDER BY f)),
q AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY account_id, sys_environment_name ORDER BY f) AS run FROM r)
SELECT account_id, sys_environment_name, min(f) AS valid_from,
       arg_max(CASE WHEN gone THEN g ELSE coalesce(u, TIMESTAMP '9999-12-31') END, f) AS valid_to, arg_max(gone, f) AS ended_by_delete,
       first(ts ORDER BY f) AS ts, first(status ORDER BY f) AS status, first(branch_code ORDER BY f) AS branch_code,
       first(currency ORDER BY f) AS currency, first(balance ORDER BY f) AS balance
FROM q GROUP BY account_id, sys_environment_name, run
"""


def unusual_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load runs with their row counts per outcome, marked where they depart from the table's recent norm."""
    return monitoring.unusual_counts(fc.load_runs(spark, data_dir), fc.load_log(spark, data_dir))


UNUSUAL_LOADS_SQL = """
WITH r AS (SELECT pipeline_run_id, table_name, min(started_dt) AS started_dt FROM load_runs GROUP BY ALL),
l AS (SELECT sys_inserted_by, table_name, count_desc, CAST(sum(total_rows) AS BIGINT) AS n FROM load_log GROUP BY ALL),
t AS (SELECT r.*, d.count_desc, coalesce(l.n, 0) AS total_rows
      FROM r CROSS JOIN (VALUES ('CTAS New Row'), ('CTAS No Change'), ('Duplicate In External Files'), ('Deleted From Source')) d(count_desc)
      LEFT JOIN l ON l.sys_inserted_by = r.pipeline_run_id AND l.table_name = r.table_name AND l.count_desc = d.count_desc),
b AS (SELECT *, list(total_rows) OVER (PARTITION BY table_name, count_desc ORDER BY started_dt, pipeline_run_id
                                       ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier FROM t),
m AS (SELECT *, CASE WHEN len(earlier) >= 7 THEN CAST(list_median(earlier) AS DOUBLE) END AS norm FROM b),
s AS (SELECT *, CASE WHEN norm IS NOT NULL THEN CAST(list_median(list_transform(earlier, lambda x: abs(x - norm))) AS DOUBLE) END AS spread FROM m)
SELECT pipeline_run_id, table_name, count_desc, started_dt, total_rows, norm, spread,
       coalesce(abs(total_rows - norm) > 5 * greatest(spread, 1), false) AS is_unusual
FROM s
"""
