from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, n_words int, n_removed int"


def test_stages_take_effect(spark, scratch):
    # documents made up for the test, one for each thing that a stage acts on
    rng = random.Random(8)
    words = ("the quick survey of rivers and lakes found that water levels had fallen in most places during long dry summer while farmers asked "
             "for help with their fields animals because prices kept rising across every region").split()

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    item = "Which of the following metals is liquid at room temperature and was once used by makers of hats in many small workshops?"
    other = "How many of the small islands in this bay were settled by fishing families before the first bridge was opened to visitors?"
    passage, copied = prose(40), prose(150)
    texts = {i: prose(120) for i in range(30)}
    texts |= {100: "win win win " * 50, 101: copied, 102: copied + " again", 103: copied, 104: prose(70) + " " + passage, 105: prose(70) + " " + passage,
              106: prose(70) + " " + other, 107: None, 108: ""}
    # 96 of their 116 runs of five words are the same
    texts[109] = prose(100)
    texts[110] = texts[109] + " " + prose(20)
    # clean text that a document with a benchmark item has first: as a passage, and as a near copy
    shared, second = prose(60), prose(150)
    texts |= {40: prose(70) + " " + item + " " + shared, 120: prose(70) + " " + shared, 41: second + " " + item, 121: second}
    # columns named like those that the stages add
    rows = [(i, t, "en", "web", None if t is None else len(t), True, 7, 7) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, other)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in pipeline.STAGES[:-1]:
        before = docs.columns
        docs = pipeline.stored(stage(spark, docs, scratch), "step")
        assert docs.columns == before
        kept.append({r.doc_id: r for r in docs.collect()})
    assert set(kept[0]) == texts.keys() - {100, 107, 108}
    assert set(kept[1]) == set(kept[0]) - {102, 103, 110, 41}
    assert set(kept[2]) == set(kept[1]) and len(kept[2][105].text.split()) == 70 and kept[2][105].n_chars == len(kept[2][105].text)
    assert kept[2][104].text == texts[104]
    assert kept[2][120].text == texts[120] and kept[2][40].text == texts[40].removesuffix(" " + shared)
    assert set(kept[3]) == set(kept[2]) - {106, 40}
    final = pipeline.run(spark, scratch)
    assert {r.doc_id for r in final.collect()} <= set(kept[3]) and "copy" in final.columns


def test_empty_table(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert pipeline.run(spark, scratch).count() == 0


def test_quality_stage_stores_no_second_copy_of_texts(spark, monkeypatch):
    from histloom.llm import fertility

    tables, store = [], fertility.stored

    def stored(df, name):
        tables.append(store(df, name))
        return tables[-1]

    monkeypatch.setattr(fertility, "stored", stored)
    words = ("the quick survey of rivers and lakes found that water levels had fallen in most places during long dry summer while farmers asked "
             "for help with their fields animals because prices kept rising across every region").split()
    text = " ".join(random.Random(8).choices(words, k=120))
    rows = [(None, text, None, "web", 9, True, 7, 7), (None, "win " * 80, None, "web", 9, True, 7, 7), (1, None, text, "web", 9, True, 7, 7)]
    kept = pipeline.good_documents(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert [r.text for r in kept] == [text]
    assert all(t.where("text is not null").isEmpty() for t in tables if "text" in t.columns)
