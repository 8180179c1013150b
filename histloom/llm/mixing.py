"""Mixing sources to target weights by repeating documents at random.

Each source has a target share of the mixed corpus, so each of its documents should
appear some mean number of times.  The number for one document is drawn from a
Poisson distribution with that mean, by inverting it at a hash of the document's id.  So
every task draws the same numbers at every attempt, and no source is moved or counted
as a whole after its size is known.  The copies are then shuffled over the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.llm.common import sent_if_small, stored, table, unused_name

#: Without given weights a source's weight is its size to this power: small sources gain.
TEMPER = 0.7
SEED = 20


def uniform(seed: int, *columns: str) -> Column:
    """A number from 0 to below 1 for each row, fixed by ``seed`` and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def poisson_steps(mean: Column) -> Column:
    """P(N <= k) for k = 0, 1, ... as far as the probabilities can be told from 1."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 40).cast("int")
    start = F.struct(F.lit(0.0).alias("log_factorial"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_factorial = state["log_factorial"] + F.ln(k.cast("double"))
        total = state["sum"] + F.exp(k * F.ln(mean) - mean - log_factorial)
        return F.struct(log_factorial.alias("log_factorial"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["steps"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, source_column: str, text_column: str, weights: Mapping[str, float] | None) -> DataFrame:
    """Per source (``of``), its ``size`` in characters and the mean number of copies (``rate``) of its documents.

    The rates leave the size of the whole corpus as it is.  A source without a given
    weight is left out; one without any text keeps a rate of 1.
    """
    sizes = docs.groupBy(F.col(source_column).alias("of")).agg(F.sum(F.coalesce(F.length(text_column), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(TEMPER))
    else:
        given = [F.when(F.col("of") == name, F.lit(float(value))) for name, value in weights.items()]
        weight = F.coalesce(*given, F.lit(0.0))
    sizes = stored(sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)), "sources")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if total.size and not total.weight:
        raise ValueError("no source with text has a weight")
    rate = F.col("weight") / F.lit(total.weight or 1.0) * F.lit(total.size or 1.0) / F.col("size")
    return sizes.select("of", "size", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", seed: int = SEED) -> DataFrame:
    """Copies of the rows of ``docs`` in random order, with the copy's number from 1 in ``copy``.

    ``weights`` gives each source its share of the characters.  Documents without a
    source form a source of their own.  Rows with one id, or none, are copied equally often.
    """
    copy, of, steps = unused_name(docs, "copy", "of", "steps")
    rates = repetition_rates(docs, source_column, text_column, weights)
    rates = stored(rates.select(F.col("of").alias(of), poisson_steps(F.col("rate")).alias(steps)), "rates")
    drawn = docs.join(sent_if_small(rates), F.col(source_column).eqNullSafe(F.col(of)), "left")
    times = F.size(F.filter(steps, lambda p: p <= uniform(seed, id_column)))
    copies = drawn.withColumn(copy, F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))).drop(of, steps)
    place = F.xxhash64(F.lit(seed + 1), id_column, copy)
    return copies.repartition(place).sortWithinPartitions(F.xxhash64(F.lit(seed + 2), id_column, copy))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    return mix_sources(table(spark, data_dir, "documents"))
