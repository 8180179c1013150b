"""Questions about what held when: events matched with versions, gaps, and history by source time.

A version covers the time from its start up to the start of what follows it.  Loads
leave a small gap after a closed version, which counts as covered.

Versions and distinct file times of one key are few, so they are put in order key by key.
Events and references of one key can be many.  They are matched with an array of the
key's versions, so they are neither multiplied nor gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histloom.functions.stamps import open_end
from histloom.operators.hot_keys import join_by_key
from histloom.operators.marts import CURRENT, FROM, LOAD_GAP, TO
from histloom.spec import HistorySpec


def with_last_version(events: DataFrame, history: DataFrame, key: list[str], at: str, columns: list[str]) -> DataFrame:
    """Each event with the newest version of its key that had started by ``at``.

    Adds the struct ``version`` with the start and ``columns``; NULL if there is none.
    """
    known = history.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(FROM, *columns))).alias("_known"))
    before = F.filter("_known", lambda v: v[FROM] <= F.col(at))
    joined = join_by_key(events, known, key, "left")
    return joined.withColumn("version", F.try_element_at(before, F.lit(-1))).drop("_known")


def _end() -> Column:
    """The end of a version, exclusive."""
    return F.when(F.col(CURRENT) == 0, F.col(TO) + F.expr(LOAD_GAP)).otherwise(F.col(TO))


def periods(history: DataFrame, key: list[str]) -> DataFrame:
    """The longest unbroken periods (``start``, ``end``) that versions of each ``key`` cover."""
    rows = history.select(*key, F.col(FROM).alias("start"), _end().alias("end")).where("start < end")
    by_start = Window.partitionBy(*key).orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = rows.withColumn("_opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    numbered = opens.withColumn("_period", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*key, "_period").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_period")


def unheld_references(history: DataFrame, referred: DataFrame, key: list[str], on: dict[str, str]) -> DataFrame:
    """Periods in which a key of ``history`` refers to something that ``referred`` did not hold.

    ``on`` maps the referring columns to the key columns of ``referred``.  Returns the key and
    the referring columns with ``missing_from``, ``missing_to`` (exclusive) and ``known``,
    whether ``referred`` has any version of it.
    """
    refers = list(dict.fromkeys([*key, *on]))
    named = periods(history.dropna(subset=list(on)), refers)
    theirs = list(on.values())
    held = referred.select(*theirs).distinct().join(periods(referred, theirs), theirs, "left").groupBy(*theirs).agg(
        F.sort_array(F.collect_list(F.when(F.col("start").isNotNull(), F.struct("start", "end")))).alias("_held"))
    held = held.select(*(F.col(b).alias(a) for a, b in on.items()), "_held")
    both = join_by_key(named, held, list(on), "left")
    inside = F.coalesce("_held", F.array().cast(held.schema["_held"].dataType))
    starts = F.concat(F.array("start"), F.transform(inside, lambda h: F.greatest(h["end"], F.col("start"))))
    ends = F.concat(F.transform(inside, lambda h: F.least(h["start"], F.col("end"))), F.array("end"))
    gaps = F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lambda g: g["a"] < g["b"])
    return both.select(*refers, F.col("_held").isNotNull().alias("known"), F.explode(gaps).alias("_gap")).select(
        *refers, F.col("_gap.a").alias("missing_from"), F.col("_gap.b").alias("missing_to"), "known")


def by_source_time(states: DataFrame, deletes: DataFrame, spec: HistorySpec, columns: list[str]) -> DataFrame:
    """The history by file time, from all ``states`` ever landed or stored and dated ``deletes`` (key, ``at``).

    One state counts for each key and file time.  It lasts until the next state or delete
    of its key; a delete at the same time as a state comes first.  Successive states with one
    version token and no delete between them are one row.
    """
    key, token, time = spec.entity_key, spec.version, spec.file_dt
    whole = states.dropna(subset=[*spec.key, token, time])
    best = whole.groupBy(*key, F.col(time).alias("at")).agg(F.max(F.struct(spec.file_name, token, *columns)).alias("state"))
    ended = deletes.select(*key, "at").distinct().withColumn("state", F.lit(None).cast(best.schema["state"].dataType))
    is_state = F.col("state").isNotNull()
    in_order = Window.partitionBy(*key).orderBy("at", is_state)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    marked = best.unionByName(ended).withColumns({
        "_next": F.min(F.when(is_state, F.col("at"))).over(later), "_deleted": F.min(F.when(~is_state, F.col("at"))).over(later)}).where(is_state)
    gone = F.col("_deleted").isNotNull() & (F.col("_next").isNull() | (F.col("_deleted") <= F.col("_next")))
    marked = marked.withColumns({"by_delete": gone, "end": F.coalesce(F.when(gone, F.col("_deleted")), "_next", open_end())})
    by_time = Window.partitionBy(*key).orderBy("at")
    goes_on = (F.lag(f"state.{token}").over(by_time) == F.col(f"state.{token}")) & ~F.lag("by_delete").over(by_time)
    runs = marked.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(by_time))
    rows = runs.groupBy(*key, "_run").agg(F.min("at").alias("valid_from"), F.min_by("state", "at").alias("state"),
                                          F.max_by(F.struct("end", "by_delete"), "at").alias("last"))
    return rows.select(*key, "valid_from", F.col("last.end").alias("valid_to"), F.col("last.by_delete").alias("ended_by_delete"),
                       *(F.col(f"state.{c}").alias(c) for c in (token, *columns)))
