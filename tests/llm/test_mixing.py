from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from histloom.llm import mixing as mx


@pytest.mark.parametrize("mean", [0.0, 0.01, 0.7, 1.0, 5.5, 80.0, 900.0])
def test_poisson_steps(spark, mean):
    got = spark.range(1).select(mx.poisson_steps(F.lit(mean))).first()[0]
    total = 0.0
    for k, p in enumerate(got):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0)
        assert p == pytest.approx(total, abs=1e-9)
    assert got[-1] == pytest.approx(1)


def test_reaches_target_shares(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 10 < 7, 'web', if(id % 10 < 9, 'books', null)) as source",
                                          "repeat('x', 10) as text", "1 as copy", "'k' as of")
    rows = mx.mix_sources(docs, {"web": 1, "books": 3}).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()
    got = {r.source: r for r in rows}
    assert None not in got
    assert got["web"].n == pytest.approx(5000, rel=0.06) and got["books"].n == pytest.approx(15000, rel=0.06)
    assert got["web"].ids == pytest.approx(14000 * (1 - math.exp(-5000 / 14000)), rel=0.06)
    whole = mx.mix_sources(docs)
    assert whole.columns == [*docs.columns, "_copy"]
    assert whole.count() == pytest.approx(20_000, rel=0.04)


def test_draws_alike_each_time_and_odd_rows(documents):
    rows = [(i, f"text {i}") for i in range(60)] + [(None, "x"), (3, "text 3"), (70, None), (71, "")]
    once, again = (Counter((r.doc_id, r.copy) for r in mx.mix_sources(documents(rows).repartition(n)).collect()) for n in (1, 5))
    assert once == again
    assert mx.mix_sources(documents([])).count() == 0
    assert mx.mix_sources(documents([(1, None)])).where("text is not null").count() == 0
