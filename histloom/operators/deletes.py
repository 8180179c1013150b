"""Deleted keys from the two delete feeds.

The id-coded feed names tables by a numeric id that means different tables in
different environments, so it is resolved through the lookup on both id and
environment.  The sync log names tables directly and marks deletes with event
type 0.  Neither feed is filtered by time or by its own current flag: a delete
stays in force for as long as it is in a feed.

The result D is a bag (repeats kept).  The merge and audit only ask whether a
key is in D, so they use :func:`deleted_keys`, which is distinct and
pre-aggregated on the map side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histloom.functions.keys import key_not_null
from histloom.operators.sizing import broadcast_if_small
from histloom.spec import HistorySpec


@dataclass(frozen=True)
class DeleteFeedColumns:
    """Column names of the two delete feeds and of the table-id lookup."""

    feed_key: str = "record_key"
    feed_table_id: str = "table_id"
    lookup_table_id: str = "table_id"
    lookup_table_name: str = "table_name"
    log_key: str = "record_key"
    log_table_name: str = "table_name"
    log_event_type: str = "event_type"
    delete_event: int = 0
    feed_time: str = "deleted_dt"
    log_time: str = "event_dt"
    environment: str = "sys_environment_name"


FEED = DeleteFeedColumns()


def _key_type(spec: HistorySpec):
    return next(f.dataType for f in spec.payload if f.name == spec.primary_key)


def id_coded_deletes(
    feed: DataFrame, lookup: DataFrame, spec: HistorySpec, cols: DeleteFeedColumns = FEED
) -> DataFrame:
    """Deletes of ``spec.table`` from the id-coded feed, resolved per environment.

    The lookup, cut to this table's name, has at most one row per id and
    environment; it is broadcast after a size check.
    """
    ids = lookup.where(F.col(cols.lookup_table_name) == spec.table).select(
        F.col(cols.lookup_table_id).alias("_tid"), F.col(cols.environment).alias("_env")
    )
    ids = broadcast_if_small(ids)
    cond = (feed[cols.feed_table_id] == ids["_tid"]) & (feed[cols.environment] == ids["_env"])
    return feed.join(ids, cond, "inner").select(
        feed[cols.feed_key].cast(_key_type(spec)).alias(spec.primary_key),
        feed[cols.environment].alias(spec.environment),
    )


def sync_log_deletes(log: DataFrame, spec: HistorySpec, cols: DeleteFeedColumns = FEED) -> DataFrame:
    """Delete events (type 0) of ``spec.table`` from the sync log; no time filter."""
    return log.where(
        (F.col(cols.log_table_name) == spec.table) & (F.col(cols.log_event_type) == cols.delete_event)
    ).select(
        F.col(cols.log_key).cast(_key_type(spec)).alias(spec.primary_key),
        F.col(cols.environment).alias(spec.environment),
    )


def collect_deletes(
    feed: DataFrame,
    lookup: DataFrame,
    log: DataFrame,
    spec: HistorySpec,
    cols: DeleteFeedColumns = FEED,
) -> DataFrame:
    """D: both feeds' deletes of this table, concatenated with repeats kept."""
    return id_coded_deletes(feed, lookup, spec, cols).unionByName(sync_log_deletes(log, spec, cols))


def dated_deletes(
    feed: DataFrame, lookup: DataFrame, log: DataFrame, spec: HistorySpec, cols: DeleteFeedColumns = FEED
) -> DataFrame:
    """Both feeds' deletes of this table with the time of each as ``at``, repeats kept."""
    names = lookup.where(F.col(cols.lookup_table_name) == spec.table)
    names = broadcast_if_small(names.select(F.col(cols.lookup_table_id).alias(cols.feed_table_id), cols.environment))
    coded = feed.join(names, [cols.feed_table_id, cols.environment])
    logged = log.where((F.col(cols.log_table_name) == spec.table) & (F.col(cols.log_event_type) == cols.delete_event))

    def dated(rows: DataFrame, record: str, time: str) -> DataFrame:
        return rows.select(F.col(record).cast(_key_type(spec)).alias(spec.primary_key), F.col(cols.environment).alias(spec.environment), F.col(time).alias("at"))

    return dated(coded, cols.feed_key, cols.feed_time).unionByName(dated(logged, cols.log_key, cols.log_time))


def deleted_keys(deletes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Distinct non-NULL keys of D; a NULL can never match, so it is dropped."""
    key = spec.entity_key
    return deletes.where(key_not_null(key)).select(*key).distinct()


def deletes_by_table(
    feed: DataFrame, lookup: DataFrame, log: DataFrame, cols: DeleteFeedColumns = FEED
) -> DataFrame:
    """Deleted keys of every table in both feeds, with how often each is reported."""
    names = broadcast_if_small(
        lookup.select(
            F.col(cols.lookup_table_id).alias("_tid"),
            F.col(cols.environment).alias("_env"),
            F.col(cols.lookup_table_name).alias("table_name"),
        )
    )
    cond = (feed[cols.feed_table_id] == names["_tid"]) & (feed[cols.environment] == names["_env"])
    resolved = feed.join(names, cond, "inner").select(
        names["table_name"],
        feed[cols.feed_key].cast("long").alias("record_key"),
        feed[cols.environment].alias("sys_environment_name"),
    )
    logged = log.where(F.col(cols.log_event_type) == cols.delete_event).select(
        F.col(cols.log_table_name).alias("table_name"),
        F.col(cols.log_key).cast("long").alias("record_key"),
        F.col(cols.environment).alias("sys_environment_name"),
    )
    return (
        resolved.unionByName(logged)
        .groupBy("table_name", "record_key", "sys_environment_name")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )
