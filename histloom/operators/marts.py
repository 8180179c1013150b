"""Tables that a warehouse builds from loaded history, and checks of what the feeds delivered.

Versions of one key are few, so working through them in order is a small step
per key.  Whatever can be large, such as the landed rows of one key, is aggregated
before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histloom.functions.stamps import flag, label, open_end
from histloom.sources.published import PublishedTable
from histloom.spec import INSERT_LABEL, HistorySpec

FROM, TO, CURRENT, UPDATED = "sys_effective_from_dt", "sys_effective_to_dt", "sys_current_ind", "sys_updated_dt"

#: A load ends a version this long before it opens the next one.
LOAD_GAP = "INTERVAL '0.00432' SECOND"


def _time(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def latest_time(rows: DataFrame, column: str) -> Column:
    """The greatest time in ``column`` as a constant, NULL without any."""
    return _time(rows.agg(F.max(column).cast("string")).first()[0])


def dimension(history: DataFrame, spec: HistorySpec, attributes: list[str]) -> DataFrame:
    """One row per run of versions of a key with the same ``attributes`` and no time between them."""
    key = spec.entity_key
    in_order = Window.partitionBy(*key).orderBy(FROM)
    goes_on = F.col(FROM) <= F.lag(TO).over(in_order) + F.expr(LOAD_GAP)
    for a in attributes:
        goes_on = goes_on & F.col(a).eqNullSafe(F.lag(a).over(in_order))
    marked = history.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    runs = marked.withColumn("_run", F.sum("_starts").over(in_order))
    last = F.max_by(F.struct(TO, CURRENT, "sys_source_deleted_ind"), FROM)
    rows = runs.groupBy(*key, "_run", *attributes).agg(F.min(FROM).alias("valid_from"), last.alias("_last"), F.count("*").alias("n_versions"))
    return rows.select(
        *key, *attributes, "valid_from", F.col(f"_last.{TO}").alias("valid_to"), (F.col(f"_last.{CURRENT}") == 1).alias("is_current"),
        (F.col("_last.sys_source_deleted_ind") == 1).alias("is_deleted"), "n_versions")


def refreshed(table: PublishedTable, rows: DataFrame, key: list[str], number: str = "dimension_key") -> DataFrame:
    """Makes ``rows`` the content of the stored ``table`` and returns it; ``number`` identifies a row for good.

    A row whose ``key`` the table has keeps its number, with the other columns as they are
    now.  New rows get numbers never used before, and rows no longer there are removed.
    """
    old = table.read()
    if old is None:
        return table.replace(table.numbered(rows, number), number)
    matched = table.write_work(rows.join(old.select(number, *key), key, "left").select(number, *rows.columns), "matched")
    added = table.numbered(matched.where(F.col(number).isNull()).drop(number), number)
    return table.replace(matched.where(F.col(number).isNotNull()).unionByName(added), number)


def with_details_over_time(history: DataFrame, details: DataFrame, on: dict[str, str], columns: list[str]) -> DataFrame:
    """Each version of ``history`` cut where its row in the history ``details`` changes.

    ``on`` maps columns of ``history`` to the key columns of ``details``.  Adds
    ``valid_from`` and ``valid_to`` of each piece and the ``columns`` as last known at its
    start, NULL before the first.  The details of a key are put in one array first, so
    a key that many rows refer to is joined, not multiplied.
    """
    known = details.groupBy(*(F.col(k).alias(f"_{k}") for k in on.values())).agg(
        F.sort_array(F.collect_set(F.struct(FROM, *columns))).alias("_known"))
    same = [F.col(a) == F.col(f"_{b}") for a, b in on.items()]
    joined = history.join(known, same, "left").withColumn("_known", F.coalesce("_known", F.array()))
    before = F.filter("_known", lambda k: k[FROM] <= F.col(FROM))
    first = F.struct(F.col(FROM).alias("at"), F.get(before, F.size(before) - 1).alias("known"))
    cuts = F.filter("_known", lambda k: (k[FROM] > F.col(FROM)) & (k[FROM] <= F.col(TO)))
    pieces = F.concat(F.array(first), F.transform(cuts, lambda k: F.struct(k[FROM].alias("at"), k.alias("known"))))
    cut = joined.withColumn("_pieces", pieces).select("*", F.posexplode("_pieces").alias("_n", "_piece"))
    following = F.get("_pieces", F.col("_n") + 1)["at"] - F.expr("INTERVAL '0.000001' SECOND")
    return cut.select(*history.columns, F.col("_piece.at").alias("valid_from"), F.coalesce(following, TO).alias("valid_to"),
                      *(F.col(f"_piece.known.{c}").alias(c) for c in columns))


def monthly_balances(history: DataFrame, spec: HistorySpec, first_month: str, months: int) -> DataFrame:
    """Accounts and balances valid at the start of each month, per environment, branch and currency."""
    starts = [F.add_months(F.lit(first_month).cast("date"), n).cast("timestamp_ntz") for n in range(months)]
    valid = F.filter(F.array(*starts), lambda m: (F.col(FROM) <= m) & (m <= F.col(TO)))
    rows = history.select(*spec.entity_key, "branch_code", "currency", "balance", F.explode(valid).alias("snapshot_dt"))
    return rows.groupBy("snapshot_dt", spec.environment, "branch_code", "currency").agg(
        F.countDistinct(*spec.key).alias("n_accounts"), F.sum("balance").alias("total_balance"))


def rolled_back(history: DataFrame, spec: HistorySpec, until: str) -> DataFrame:
    """The history as it stood after the last load at or before ``until``."""
    undone = F.col(UPDATED) > _time(until)
    again = {TO: open_end(), CURRENT: flag(1), "sys_source_deleted_ind": flag(0), UPDATED: F.col(FROM), "sys_updated_by": label(INSERT_LABEL)}
    kept = history.where(F.col(FROM) <= _time(until))
    return kept.select(*(F.when(undone, again[c]).otherwise(F.col(c)).alias(c) if c in again else c for c in spec.history_columns))


def missed_changes(events: DataFrame, landing: DataFrame, history: DataFrame, dkeys: DataFrame, spec: HistorySpec) -> DataFrame:
    """Insert and update events of the sync log that no extract file brought.

    Events after the newest landed file are not due yet, and deleted keys are excused.
    """
    key, seen = spec.entity_key, [*spec.entity_key, spec.file_dt]
    last = landing.select(*seen).union(history.select(*seen)).groupBy(*key).agg(F.max(spec.file_dt).alias("last_file_dt"))
    due = events.where((F.col("table_name") == spec.table) & F.col("event_type").isin(1, 2) & (F.col("event_dt") <= latest_time(landing, spec.file_dt)))
    due = due.withColumnRenamed("record_key", spec.primary_key).join(dkeys.select(*key), key, "left_anti").join(last, key, "left")
    missed = due.where(F.col("last_file_dt").isNull() | (F.col("last_file_dt") < F.col("event_dt")))
    return missed.select("sync_id", F.col(spec.primary_key).alias("record_key"), spec.environment, "event_type", "event_dt", "last_file_dt")


def extract_differences(landing: DataFrame, merged: DataFrame, dkeys: DataFrame, spec: HistorySpec, extract_job: str) -> DataFrame:
    """Keys whose current version disagrees with the newest full extract, with the problem.

    Versions from files after the extract are newer than it and raise none.
    """
    key = spec.entity_key
    whole = F.lit(True)
    for k in key:
        whole = whole & F.col(k).isNotNull()
    full = landing.where((F.col("sys_extract_job_name") == extract_job) & whole)
    taken = latest_time(landing.where(F.col("sys_extract_job_name") == extract_job), spec.file_dt)
    extract = full.where(F.col(spec.file_dt) == taken).groupBy(*key).agg(F.collect_set(spec.version).alias("_tokens"))
    current = merged.where((F.col(CURRENT) == 1) & whole).select(*key, spec.version, spec.file_dt, F.lit(True).alias("_loaded"))
    both = current.join(extract, key, "full").join(dkeys.select(*key, F.lit(True).alias("_deleted")), key, "left")
    older, same = F.col(spec.file_dt) <= taken, F.coalesce(F.array_contains("_tokens", F.col(spec.version)), F.lit(False))
    problem = (F.when(F.col("_loaded").isNull(), F.when(F.col("_deleted").isNull(), "not in history"))
               .when(older & F.col("_tokens").isNull(), "not in extract").when(older & ~same, "other version"))
    return both.select(*key, problem.alias("problem")).where("problem is not null").distinct()


def load_durations(log: DataFrame, attempts: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Per load run: rows landed, versions opened and closed, and the time from first start to last end."""
    run = {"batch_id": "batch_id", "table_name": "table_name", "sys_inserted_dt": "run_clock", "sys_inserted_by": "pipeline_run_id"}
    runs = log.groupBy(*(F.col(c).alias(n) for c, n in run.items())).agg(F.sum("total_rows").alias("rows_landed"))
    changes = None
    for name, history in histories.items():
        opened = history.select(F.col(FROM).alias("run_clock"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
        closed = history.where(F.col(CURRENT) == 0).select(F.col(UPDATED).alias("run_clock"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
        both = opened.union(closed).withColumn("table_name", F.lit(name))
        changes = both if changes is None else changes.union(both)
    changes = changes.groupBy("table_name", "run_clock").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    times = attempts.groupBy("pipeline_run_id", "table_name").agg(F.min("started_dt").alias("started_dt"), F.max("ended_dt").alias("ended_dt"))
    joined = runs.join(changes, ["table_name", "run_clock"], "left").join(times, ["pipeline_run_id", "table_name"], "left")

    def versions(column: str) -> Column:
        return F.when(F.col("table_name").isin(*histories), F.coalesce(column, F.lit(0))).cast("long").alias(f"versions_{column}")

    seconds = F.timestamp_diff("MICROSECOND", F.col("started_dt"), F.col("ended_dt")) / 1e6
    return joined.select(*run.values(), "rows_landed", versions("opened"), versions("closed"), "started_dt", "ended_dt", seconds.alias("run_seconds"))
