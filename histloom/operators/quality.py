"""Checks of landed rows against each other and against history, before a load.

* :func:`environment_variants` finds environment names written with another
  case or with surrounding blanks (``PROD``, ``test ``).  The environment is
  part of the entity key, so such a row becomes a separate entity next to the
  one it belongs to; the report counts how many keys are split that way.
* :func:`replayed_files` counts, per landed file, the rows that repeat a
  version already in history.  A file whose rows are all repeats is an old
  extract landed again; its rows can never become versions.

Both are aggregations that reduce on the map side first, so a key or file
holding a large share of the rows never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histloom.functions.keys import key_not_null
from histloom.operators.sizing import broadcast_if_small
from histloom.spec import HistorySpec


def canonical_environment(col: Column) -> Column:
    """The spelling an environment name should have: lower case, no surrounding blanks."""
    return F.lower(F.trim(col))


def environment_variants(rows: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per landed environment spelling that differs from its canonical form.

    Columns: ``table_name``, ``sys_environment_name`` (as landed),
    ``canonical_name``, ``n_rows``, ``n_keys`` (distinct non-NULL primary keys)
    and ``n_split_keys``: keys of that spelling that also exist under the
    canonical spelling in landing or history.

    Variant rows are few, so their distinct keys are broadcast after a size
    check and the canonical side is streamed past them without a shuffle;
    above the bound the join is shuffled.
    """
    env, pk = spec.environment, spec.primary_key
    variant = rows.where(F.col(env).isNotNull() & (F.col(env) != canonical_environment(F.col(env))))
    stats = variant.groupBy(env).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.countDistinct(pk).cast("long").alias("n_keys"),
    )
    vkeys = (
        variant.where(F.col(pk).isNotNull())
        .select(F.col(pk).alias("_vk"), F.col(env).alias("_venv"), canonical_environment(F.col(env)).alias("_canon"))
        .distinct()
    )
    vkeys = broadcast_if_small(vkeys)
    canonical = (
        rows.select(pk, env)
        .unionByName(history.select(pk, env))
        .where(key_not_null([pk, env]) & (F.col(env) == canonical_environment(F.col(env))))
    )
    split = (
        canonical.join(vkeys, (canonical[pk] == vkeys["_vk"]) & (canonical[env] == vkeys["_canon"]), "inner")
        .select("_venv", "_vk")
        .distinct()
        .groupBy("_venv")
        .agg(F.count(F.lit(1)).cast("long").alias("n_split_keys"))
    )
    return stats.join(split, stats[env] == split["_venv"], "left").select(
        F.lit(spec.table).alias("table_name"),
        stats[env].alias("sys_environment_name"),
        canonical_environment(stats[env]).alias("canonical_name"),
        "n_rows",
        "n_keys",
        F.coalesce(split["n_split_keys"], F.lit(0)).cast("long").alias("n_split_keys"),
    )


def replayed_files(rows: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per landed file: rows, rows repeating a stored version of their key, and whether all do.

    A row repeats a version when history holds a row of the same K with the
    same token; NULLs never match.  Landed rows are first counted per (file,
    K, token), so repeats collapse before the shuffle, and history gives its
    distinct (K, token) pairs, so the join never multiplies rows.
    """
    key, ts = spec.entity_key, spec.version
    per = rows.groupBy(spec.file_name, *key, ts).agg(
        F.count(F.lit(1)).alias("_n"), F.max(spec.file_dt).alias("_fdt")
    )
    tokens = (
        history.where(key_not_null(key) & F.col(ts).isNotNull())
        .select(*key, ts)
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    joined = per.join(tokens, [*key, ts], "left")
    return joined.groupBy(spec.file_name).agg(
        F.max("_fdt").alias("latest_file_dt"),
        F.sum("_n").cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_seen"), F.col("_n"))), F.lit(0)).cast("long").alias("seen_rows"),
    ).withColumn("replay", F.col("seen_rows") == F.col("total_rows"))
