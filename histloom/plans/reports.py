"""Read-only jobs over a ``fin_core`` data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; none writes
anything.  They compose the operators the load uses, so each one shows one
step of the load, or reports on landing, deletes, history or the load log.
The constant after each job is DuckDB SQL that states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.operators import audit, deletes, landing, merge, profile, quality
from histloom.plans import fin_core as fc
from histloom.spec import COUNT_GROUP, RANK_COLUMN, HistorySpec, Run

ACCOUNT, CONTACT, RUN = fc.ACCOUNT, fc.CONTACT, fc.EXAMPLE_RUN


class MergeInputs:
    """What the merge of one table reads, built the way the load builds it.

    Parts are built on first use.  A report that needs every row's rank takes
    the newest row per key from the ranking; one that does not uses the
    cheaper partial top-1.  Both pick the same row.
    """

    def __init__(self, spark: SparkSession, data_dir: str, spec: HistorySpec, run: Run = RUN) -> None:
        self.spark, self.data_dir, self.spec, self.run = spark, data_dir, spec, run
        self.landing = fc.landing(spark, data_dir, spec)
        self.history = fc.history(spark, data_dir, spec)
        self.deletes = fc.feeds(spark, data_dir).collect(spec)
        self.dkeys = deletes.deleted_keys(self.deletes, spec)
        self.changes = merge.change_summary(self.landing, spec)
        self._ranked: DataFrame | None = None

    @property
    def ranked(self) -> DataFrame:
        if self._ranked is None:
            self._ranked = landing.rank_landing(self.landing, self.spec)
        return self._ranked

    @property
    def latest(self) -> DataFrame:
        if self._ranked is not None:
            return self._ranked.where(F.col(RANK_COLUMN) == 1).drop(RANK_COLUMN)
        return landing.latest_per_key(self.landing, self.spec)

    def merged(self, with_branch: bool = False) -> DataFrame:
        return merge.merge_history(
            self.history, self.latest, self.changes, self.dkeys, self.spec, self.run, with_branch=with_branch
        )

    def flags(self) -> DataFrame:
        return audit.current_version_flags(self.merged(), self.spec, self.run)


def inputs(spark: SparkSession, data_dir: str, spec: HistorySpec, run: Run = RUN) -> MergeInputs:
    return MergeInputs(spark, data_dir, spec, run)


# ------------------------------------------------------------------ landing


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account rows with the declared schema (files checked first)."""
    return fc.landing(spark, data_dir, ACCOUNT)


READ_LANDING_SQL = "SELECT * FROM account_incr"


def rank_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed account row numbered within its key, newest file first."""
    return landing.rank_landing(fc.landing(spark, data_dir, ACCOUNT), ACCOUNT)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed row of each account key."""
    return landing.latest_per_key(fc.landing(spark, data_dir, ACCOUNT), ACCOUNT)


def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account rows; zero stops a load."""
    return landing.batch_row_count(fc.landing(spark, data_dir, ACCOUNT))


BATCH_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM account_incr"


def landed_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account rows per extract file, all ranks."""
    return landing.landed_per_file(fc.landing(spark, data_dir, ACCOUNT), ACCOUNT)


LANDED_PER_FILE_SQL = (
    "SELECT sys_file_name, CAST(count(*) AS BIGINT) AS total_rows FROM account_incr GROUP BY sys_file_name"
)


def top_landed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 account keys with most landed rows, ties at the cut kept."""
    return landing.top_landed_keys(fc.landing(spark, data_dir, ACCOUNT), ACCOUNT, 100)


TOP_LANDED_KEYS_SQL = """
WITH s AS (
  SELECT account_id, sys_environment_name, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(DISTINCT sys_file_name) AS BIGINT) AS n_files, max(sys_file_dt) AS latest_file_dt
  FROM account_incr GROUP BY account_id, sys_environment_name),
c AS (SELECT n_rows FROM s ORDER BY n_rows DESC LIMIT 1 OFFSET 99)
SELECT * FROM s WHERE n_rows >= coalesce((SELECT n_rows FROM c), 0)
"""


def approx_keys_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct keys per landed account file."""
    return landing.approx_keys_per_file(fc.landing(spark, data_dir, ACCOUNT), ACCOUNT)


def validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account and contact rows with a NULL key, environment, token or file time."""
    return landing.validate_landing(fc.landing(spark, data_dir, ACCOUNT), ACCOUNT).unionByName(
        landing.validate_landing(fc.landing(spark, data_dir, CONTACT), CONTACT)
    )


def _validate_sql(spec: HistorySpec) -> str:
    k = spec.primary_key
    checks = [
        (f"{k} IS NULL", "null key"),
        ("sys_environment_name IS NULL", "null environment"),
        ("ts IS NULL", "null ts"),
        ("sys_file_dt IS NULL", "null file time"),
    ]
    return " UNION ALL ".join(
        f"SELECT '{spec.table}' AS table_name, CAST({k} AS BIGINT) AS record_key, sys_environment_name, "
        f"sys_file_name, '{p}' AS problem FROM {spec.table}_incr WHERE {c}"
        for c, p in checks
    )


VALIDATE_LANDING_SQL = f"{_validate_sql(ACCOUNT)} UNION ALL {_validate_sql(CONTACT)}"


def environment_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account and contact environment names that differ from their canonical spelling."""
    return quality.environment_variants(
        fc.landing(spark, data_dir, ACCOUNT), fc.history(spark, data_dir, ACCOUNT), ACCOUNT
    ).unionByName(
        quality.environment_variants(fc.landing(spark, data_dir, CONTACT), fc.history(spark, data_dir, CONTACT), CONTACT)
    )


def _variants_sql(spec: HistorySpec) -> str:
    k, t = spec.primary_key, spec.table
    return f"""
SELECT '{t}' AS table_name, v.sys_environment_name, lower(trim(v.sys_environment_name)) AS canonical_name,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT v.{k}) AS BIGINT) AS n_keys,
       CAST(count(DISTINCT v.{k}) FILTER (WHERE EXISTS (
         SELECT 1 FROM (SELECT {k}, sys_environment_name FROM {t}_incr
                        UNION ALL SELECT {k}, sys_environment_name FROM {t}_hist) c
         WHERE c.{k} = v.{k} AND c.sys_environment_name = lower(trim(v.sys_environment_name))
       )) AS BIGINT) AS n_split_keys
FROM {t}_incr v
WHERE v.sys_environment_name <> lower(trim(v.sys_environment_name))
GROUP BY v.sys_environment_name
"""


ENVIRONMENT_VARIANTS_SQL = f"{_variants_sql(ACCOUNT)} UNION ALL {_variants_sql(CONTACT)}"


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed account file, the rows that repeat a version already in history."""
    return quality.replayed_files(fc.landing(spark, data_dir, ACCOUNT), fc.history(spark, data_dir, ACCOUNT), ACCOUNT)


REPLAYED_FILES_SQL = """
SELECT sys_file_name, max(sys_file_dt) AS latest_file_dt, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM account_hist h
         WHERE h.account_id = l.account_id AND h.sys_environment_name = l.sys_environment_name AND h.ts = l.ts
       )) AS BIGINT) AS seen_rows,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM account_hist h
         WHERE h.account_id = l.account_id AND h.sys_environment_name = l.sys_environment_name AND h.ts = l.ts
       )) = count(*) AS replay
FROM account_incr l
GROUP BY sys_file_name
"""


def history_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day and payload column of account and contact history, how often versions changed it."""
    return profile.column_changes(fc.history(spark, data_dir, ACCOUNT), ACCOUNT).unionByName(
        profile.column_changes(fc.history(spark, data_dir, CONTACT), CONTACT)
    )


def _column_changes_sql(spec: HistorySpec) -> str:
    t, k = spec.table, spec.primary_key
    cols = [c for c in spec.payload_columns if c not in (*spec.key, spec.version)]
    flags = ", ".join(f"CAST(c.{c} IS DISTINCT FROM p.{c} AS INTEGER) AS {c}" for c in cols)
    sums = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in cols)
    return f"""
SELECT * FROM (
  WITH n AS (
    SELECT *, row_number() OVER (PARTITION BY {k}, sys_environment_name
                                 ORDER BY sys_effective_from_dt, sys_effective_to_dt, ts) AS pos
    FROM {t}_hist),
  d AS (
    SELECT CAST(c.sys_effective_from_dt AS DATE) AS load_day, {flags}
    FROM n c JOIN n p
      ON c.{k} = p.{k} AND c.sys_environment_name = p.sys_environment_name AND c.pos = p.pos + 1),
  g AS (SELECT load_day, CAST(count(*) AS BIGINT) AS n_transitions, {sums} FROM d GROUP BY load_day)
  SELECT '{t}' AS table_name, column_name, load_day, n_transitions, n_changed
  FROM (UNPIVOT g ON {", ".join(cols)} INTO NAME column_name VALUE n_changed)
)"""


HISTORY_COLUMN_CHANGES_SQL = f"{_column_changes_sql(ACCOUNT)} UNION ALL {_column_changes_sql(CONTACT)}"


# ------------------------------------------------------------------ deletes


def id_coded_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account deletes of the id-coded feed, resolved per environment."""
    return deletes.id_coded_deletes(fc.delete_feed(spark, data_dir), fc.table_ids(spark, data_dir), ACCOUNT)


ID_CODED_DELETES_SQL = (
    "SELECT f.record_key AS account_id, f.sys_environment_name FROM delete_feed f JOIN table_ids t "
    "ON f.table_id = t.table_id AND f.sys_environment_name = t.sys_environment_name "
    "WHERE t.table_name = 'account'"
)


def sync_log_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account delete events of the sync log."""
    return deletes.sync_log_deletes(fc.sync_log(spark, data_dir), ACCOUNT)


SYNC_LOG_DELETES_SQL = (
    "SELECT record_key AS account_id, sys_environment_name FROM sync_log "
    "WHERE table_name = 'account' AND event_type = 0"
)


def collect_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deleted account keys of both feeds, repeats kept."""
    return fc.feeds(spark, data_dir).collect(ACCOUNT)


def deletes_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted keys of every source table, with how often each was reported."""
    return deletes.deletes_by_table(
        fc.delete_feed(spark, data_dir), fc.table_ids(spark, data_dir), fc.sync_log(spark, data_dir)
    )


DELETES_BY_TABLE_SQL = """
SELECT table_name, record_key, sys_environment_name, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT t.table_name, f.record_key, f.sys_environment_name FROM delete_feed f JOIN table_ids t
    ON f.table_id = t.table_id AND f.sys_environment_name = t.sys_environment_name
  UNION ALL
  SELECT table_name, record_key, sys_environment_name FROM sync_log WHERE event_type = 0
) GROUP BY ALL
"""


# -------------------------------------------------------------------- merge


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next account history: carry, expire, soft-delete and insert."""
    return inputs(spark, data_dir, ACCOUNT).merged()


def merge_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next contact history by the same rules; NULL keys, tokens and file times occur."""
    return inputs(spark, data_dir, CONTACT).merged()


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current account snapshot: the open version of every key."""
    return merge.current_rows(fc.history(spark, data_dir, ACCOUNT))


CURRENT_ROWS_SQL = "SELECT * FROM account_hist WHERE sys_current_ind = 1"


def closed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed account versions, carried unchanged by every load."""
    return merge.closed_rows(fc.history(spark, data_dir, ACCOUNT))


CLOSED_ROWS_SQL = "SELECT * FROM account_hist WHERE sys_current_ind = 0"


def unchanged_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current account versions this batch neither changes nor deletes."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.unchanged_current(i.history, i.changes, i.dkeys, ACCOUNT, RUN)


def expire_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current account versions replaced by a newer landed token, closed."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.expire_updated(i.history, i.changes, i.dkeys, ACCOUNT, RUN)


def expire_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current account versions of deleted keys, closed and flagged."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.expire_deleted(i.history, i.dkeys, ACCOUNT, RUN)


def close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current account versions ended by an update or a delete."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.close_versions(i.history, i.changes, i.dkeys, ACCOUNT, RUN)


def drop_seen_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account rows whose token no version of their key has."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.drop_seen_versions(i.ranked, i.history, ACCOUNT)


def drop_stale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account rows from a file later than every version of their key."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.drop_stale_files(i.ranked, i.history, ACCOUNT)


def drop_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed account rows whose key is not deleted."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.drop_deleted_keys(i.ranked, i.dkeys, ACCOUNT)


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed account rows that pass every insert rule, stamped as open."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.open_versions(i.latest, i.history, i.dkeys, ACCOUNT, RUN)


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each merge branch produced in one account load."""
    return merge.merge_summary(inputs(spark, data_dir, ACCOUNT).merged(with_branch=True))


def insert_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why newest landed account rows did not become versions."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.insert_rejections(i.latest, i.history, i.dkeys, ACCOUNT)


def rejected_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed account file, how many newest rows each insert rule rejects."""
    i = inputs(spark, data_dir, ACCOUNT)
    return merge.rejections_per_file(i.latest, i.history, i.dkeys, ACCOUNT)


# -------------------------------------------------------------------- audit


def classify_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed account row with each audit label whose condition holds."""
    i = inputs(spark, data_dir, ACCOUNT)
    return audit.classify_landing(i.ranked, i.flags(), i.dkeys, ACCOUNT)


def qa_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-1 account rows whose key has a current version stamped by this run."""
    i = inputs(spark, data_dir, ACCOUNT)
    return audit.qa_new_rows(i.ranked, i.flags(), ACCOUNT)


def qa_no_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-1 account rows whose key kept a current version of an earlier run."""
    i = inputs(spark, data_dir, ACCOUNT)
    return audit.qa_no_change(i.ranked, i.flags(), ACCOUNT)


def qa_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows superseded by a newer row of the same key in this batch."""
    return audit.qa_duplicates(rank_landing(spark, data_dir), ACCOUNT)


def qa_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-1 account rows whose key is deleted."""
    i = inputs(spark, data_dir, ACCOUNT)
    return audit.qa_deleted(i.ranked, i.dkeys, ACCOUNT)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled account rows per file, environment, table, source system and label.

    Counted the way the load counts them: the newest row per key is labelled by
    joins on K, and rows above it are counted as landed rows less newest rows,
    so no landed row is ranked or labelled one by one.
    """
    i = inputs(spark, data_dir, ACCOUNT)
    counts = audit.load_counts_from_batch(i.landing, i.latest, i.flags(), i.dkeys, ACCOUNT)
    return counts.select(*COUNT_GROUP, "count_desc", "total_rows")


def logged_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged rows per batch and file, read back from the load log."""
    return audit.logged_per_file(fc.load_log(spark, data_dir))


LOGGED_PER_FILE_SQL = (
    "SELECT batch_id, dest_file_name, CAST(sum(total_rows) AS BIGINT) AS total_rows "
    "FROM load_log GROUP BY batch_id, dest_file_name"
)


def _contact_counts(i: MergeInputs) -> DataFrame:
    return audit.load_counts(audit.classify_landing(i.ranked, i.flags(), i.dkeys, CONTACT))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact files whose landed rows differ from what the run would log."""
    i = inputs(spark, data_dir, CONTACT)
    landed = landing.landed_per_file(i.landing, CONTACT)
    logged = audit.counts_per_file(_contact_counts(i)).withColumnRenamed("sys_file_name", "dest_file_name")
    return audit.reconcile_counts(landed, logged)


def duplicate_current_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact keys the merge leaves with more than one current version."""
    return audit.duplicate_current_keys(inputs(spark, data_dir, CONTACT).merged(), CONTACT)


def unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-1 contact rows that get no audit label in the contact load."""
    i = inputs(spark, data_dir, CONTACT)
    return audit.unlabelled_rows(i.ranked, i.flags(), i.dkeys, CONTACT)


def log_history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged new-row counts of earlier loads that the histories do not hold."""
    hist = {s.table: (fc.history(spark, data_dir, s), s) for s in (ACCOUNT, CONTACT)}
    return audit.log_history_consistency(fc.load_log(spark, data_dir), hist)


LOG_HISTORY_CONSISTENCY_SQL = """
WITH g AS (
  SELECT batch_id, table_name, dest_file_name, environment_name, sys_inserted_dt, sum(total_rows) AS logged
  FROM load_log WHERE count_desc = 'CTAS New Row' GROUP BY ALL),
s AS (
  SELECT 'account' AS table_name, sys_file_name, sys_environment_name, sys_effective_from_dt, count(*) AS stored
  FROM account_hist GROUP BY ALL
  UNION ALL
  SELECT 'contact', sys_file_name, sys_environment_name, sys_effective_from_dt, count(*)
  FROM contact_hist GROUP BY ALL)
SELECT g.batch_id, g.table_name, g.dest_file_name, g.environment_name, CAST(g.logged AS BIGINT) AS logged,
       CAST(coalesce(s.stored, 0) AS BIGINT) AS stored
FROM g LEFT JOIN s ON g.table_name = s.table_name AND g.dest_file_name = s.sys_file_name
  AND g.environment_name = s.sys_environment_name AND g.sys_inserted_dt = s.sys_effective_from_dt
WHERE g.table_name IN ('account', 'contact') AND g.logged <> coalesce(s.stored, 0)
"""


def load_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-log totals per table, label and load day."""
    return audit.load_log_summary(fc.load_log(spark, data_dir))


LOAD_LOG_SUMMARY_SQL = """
SELECT table_name, count_desc, CAST(sys_inserted_dt AS DATE) AS load_date,
       CAST(sum(total_rows) AS BIGINT) AS total_rows, CAST(count(DISTINCT batch_id) AS BIGINT) AS n_batches,
       CAST(count(DISTINCT dest_file_name) AS BIGINT) AS n_files
FROM load_log GROUP BY ALL
"""


# ------------------------------------------------------------------ history

AS_OF = "2025-09-30 12:00:00"
CHANGES_SINCE = "2025-12-01 00:00:00"


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account version of every key valid at load time 2025-09-30 12:00."""
    return profile.history_as_of(fc.history(spark, data_dir, ACCOUNT), AS_OF)


HISTORY_AS_OF_SQL = (
    f"SELECT * FROM account_hist WHERE sys_effective_from_dt <= TIMESTAMP '{AS_OF}' "
    f"AND TIMESTAMP '{AS_OF}' <= sys_effective_to_dt"
)


def history_changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account versions touched by loads after 2025-12-01."""
    return profile.history_changes_since(fc.history(spark, data_dir, ACCOUNT), CHANGES_SINCE, ACCOUNT)


HISTORY_CHANGES_SINCE_SQL = (
    "SELECT account_id, sys_environment_name, ts, sys_effective_from_dt, sys_updated_dt, sys_updated_by, "
    f"sys_current_ind, sys_source_deleted_ind FROM account_hist WHERE sys_updated_dt > TIMESTAMP '{CHANGES_SINCE}'"
)


def key_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account key: versions, open versions, ever deleted, covered span."""
    return profile.key_version_counts(fc.history(spark, data_dir, ACCOUNT), ACCOUNT)


KEY_VERSION_COUNTS_SQL = """
SELECT account_id, sys_environment_name, CAST(count(*) AS BIGINT) AS n_versions,
       CAST(count(*) FILTER (WHERE sys_current_ind = 1) AS BIGINT) AS n_current,
       coalesce(bool_or(sys_source_deleted_ind = 1), false) AS ever_deleted,
       min(sys_effective_from_dt) AS first_from, max(sys_effective_to_dt) AS last_to
FROM account_hist GROUP BY account_id, sys_environment_name
"""


def deleted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-deleted account keys and when the delete was applied."""
    return profile.deleted_entities(fc.history(spark, data_dir, ACCOUNT), ACCOUNT)


DELETED_ENTITIES_SQL = """
SELECT account_id, sys_environment_name,
       max(CASE WHEN sys_source_deleted_ind = 1 THEN sys_updated_dt END) AS deleted_at
FROM account_hist GROUP BY account_id, sys_environment_name
HAVING NOT coalesce(bool_or(sys_current_ind = 1), false) AND coalesce(bool_or(sys_source_deleted_ind = 1), false)
"""


def closed_only_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account keys with only closed versions and no delete on record."""
    d = deletes.deleted_keys(fc.feeds(spark, data_dir).collect(ACCOUNT), ACCOUNT)
    return profile.closed_only_keys(fc.history(spark, data_dir, ACCOUNT), d, ACCOUNT)


def history_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of versions of one account or contact key with overlapping validity."""
    return profile.history_overlaps(fc.history(spark, data_dir, ACCOUNT), ACCOUNT).unionByName(
        profile.history_overlaps(fc.history(spark, data_dir, CONTACT), CONTACT)
    )


def _overlaps_sql(spec: HistorySpec, v: str) -> str:
    k = spec.primary_key
    return f"""SELECT '{spec.table}' AS table_name, CAST(a.{k} AS BIGINT) AS record_key, a.sys_environment_name,
       a.f AS first_from, b.f AS second_from
FROM {v} a JOIN {v} b
  ON a.{k} = b.{k} AND a.sys_environment_name = b.sys_environment_name
 AND (a.f < b.f OR (a.f = b.f AND a.rid < b.rid)) AND a.f <= b.t AND b.f <= a.t"""


def _versions_sql(spec: HistorySpec) -> str:
    return (
        f"SELECT {spec.primary_key}, sys_environment_name, sys_effective_from_dt AS f, sys_effective_to_dt AS t, "
        f"row_number() OVER () AS rid FROM {spec.table}_hist "
        "WHERE sys_effective_from_dt IS NOT NULL AND sys_effective_to_dt IS NOT NULL"
    )


HISTORY_OVERLAPS_SQL = (
    f"WITH va AS MATERIALIZED ({_versions_sql(ACCOUNT)}), vc AS MATERIALIZED ({_versions_sql(CONTACT)}) "
    f"{_overlaps_sql(ACCOUNT, 'va')} UNION ALL {_overlaps_sql(CONTACT, 'vc')}"
)
