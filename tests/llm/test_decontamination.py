from __future__ import annotations

import random

import pytest

from histloom.llm import decontamination as dc

# questions made up for the test
QUESTIONS = [
    (1, "A train leaves the station at noon and Anna drives 40 km to meet it while Ben drives 40 km to the harbour before the boat sails away."),
    (2, "Which of the following metals is liquid at room temperature and was once used by makers of hats in many small workshops?"),
    (3, "too short for a window"), (4, None),
]
FILLER = "The council met on Monday to talk about the bridge, and nobody from the paper was there to write it down. "


@pytest.fixture()
def benchmark(spark):
    return spark.createDataFrame(QUESTIONS, "item_id long, text string")


def test_finds_copies_and_new_values_but_not_chance(spark, documents, benchmark):
    train = QUESTIONS[0][1]
    rows = [(1, FILLER * 5 + train + FILLER), (2, FILLER + train.replace("Anna", "Olga").replace("Ben", "Igor").replace("40", "75").replace("km", "miles")),
            (3, FILLER + train.replace("drives 40 km to the", "drives 90 km to the").replace("leaves the station", "waits")),
            (4, FILLER * 50), (5, None), (6, ""), (7, QUESTIONS[1][1].upper().replace("?", "")), (8, QUESTIONS[1][1].replace(" ", "\n")),
            (9, "A B C D E F 1 2 3 4 5 km " * 20), (10, FILLER * 3000 + QUESTIONS[1][1]), (None, train), (11, QUESTIONS[2][1])]
    got = {(r.doc_id, r.item_id): r for r in dc.contaminated(documents(rows), benchmark).collect()}
    assert set(got) == {(1, 1), (2, 1), (3, 1), (7, 2), (8, 2), (10, 2), (11, 3)}
    assert got[2, 1].found_windows == got[2, 1].item_windows
    assert got[3, 1].found_windows < got[2, 1].found_windows
    assert got[10, 2].first_word >= 3000 * len(FILLER.split())


def test_slots_must_repeat_alike(documents, benchmark):
    middle = "drives {} km to meet it while Ben drives {} km to the harbour before"
    rows = [(1, middle.format(7, 7)), (2, middle.format(7, 8))]
    got = {r.doc_id: r.found_windows for r in dc.contaminated(documents(rows), benchmark).collect()}
    assert got[1] > got.get(2, 0)


def test_finds_items_without_a_telling_window(spark, documents):
    # questions made up for the test: short ones, and one of names, numbers and units
    race = "Tom ran 12 km in 50 minutes and Ann ran 9 km in 40 minutes. Who was faster?"
    items = spark.createDataFrame([(1, race), (2, "Who wrote Faust?"), (3, "..."), (4, "What is 7 times 8?")], "item_id long, text string")
    again = race.replace("Tom", "Max").replace("Ann", "Eva").replace("12", "15").replace("50", "70").replace("9", "8").replace("40", "30")
    rows = [(1, FILLER + race + " " + FILLER), (2, "Exercise " + again), (3, "They asked: Who wrote Faust? - Nobody knew"), (4, "Who wrote Emma?"),
            (5, FILLER * 20 + "What is 7\ntimes 8? ..."), (6, "What is 6 times 9?"), (7, FILLER), (8, again.replace("minutes. Who", "km. Who"))]
    got = {(r.doc_id, r.item_id): r for r in dc.contaminated(documents(rows), items).collect()}
    assert set(got) == {(1, 1), (2, 1), (3, 2), (5, 4)}
    assert got[1, 1].first_word == len(FILLER.split()) and got[3, 2].first_word == 2
    assert all(r.found_windows == r.item_windows == 1 for r in got.values())


def test_template_keeps_one_word_for_each(spark):
    text = "Then Anna paid $5,000.00 for 3kg, i.e. 12 km. New -- York's (Big) x2y été"
    row = spark.range(1).select(dc.template_words(dc.plain_words(dc.F.lit(text))).alias("t")).first()
    n, d, u = dc.NAME, dc.NUMBER, dc.UNIT
    assert row.t == ["then", n, "paid", d, "for", d, "ie", d, u, "new", "", n, "big", d, "été"]


def test_empty_tables(documents, benchmark):
    assert dc.contaminated(documents([]), benchmark).count() == 0
    assert dc.contaminated(documents([(1, FILLER)]), benchmark.limit(0)).count() == 0


def test_finds_copies_in_any_case(documents, benchmark):
    # the question made up above, written in capitals, as a title, as a title with small words, and without capitals
    metals, small = QUESTIONS[1][1], {"of", "the", "is", "at", "and", "was", "by", "in"}
    title = " ".join(w if w in small else w.capitalize() for w in metals.split())
    rows = [(1, FILLER + metals.upper()), (2, FILLER + metals.title()), (3, FILLER + title), (4, metals.lower()), (5, FILLER.upper()),
            (6, QUESTIONS[0][1].lower()), (7, QUESTIONS[0][1].upper()), (8, "TOO SHORT FOR A WINDOW")]
    got = {(r.doc_id, r.item_id): r for r in dc.contaminated(documents(rows), benchmark).collect()}
    assert set(got) == {(1, 2), (2, 2), (3, 2), (4, 2), (6, 1), (7, 1), (8, 3)}
    assert all(r.found_windows == r.item_windows for k, r in got.items() if k != (3, 2))


def test_stock_phrases_tell_nothing(spark, documents):
    # items made up for the test that all open with the same instruction
    stock = "Read the following passage with care and then choose the best of the four answers given below it: "
    rng = random.Random(4)
    own = {i: " ".join([WORDS[i], *rng.choices(WORDS, k=14)]) for i in range(20)}
    items = spark.createDataFrame([(i, stock + t) for i, t in own.items()] + [(99, stock)], "item_id long, text string")
    rows = [(1, FILLER + stock + "nobody did."), (2, FILLER + own[7]), (3, stock + own[3])]
    got = {(r.doc_id, r.item_id) for r in dc.contaminated(documents(rows), items).collect()}
    assert got == {(2, 7), (3, 3), (1, 99), (3, 99)}


WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("lor", "nit", "sep", "tam", "ver", "zu")]


def test_matches_comparison_of_all_windows(spark, documents):
    # texts of made-up words, with stretches of the items in them
    rng = random.Random(9)
    items = {i: rng.choices(WORDS, k=rng.randint(10, 40)) for i in range(40)}
    texts = {}
    for d in range(150):
        words = rng.choices(WORDS, k=rng.randint(5, 60))
        item = items[rng.randrange(40)]
        start = rng.randrange(len(item))
        words[30:30] = item[start : start + rng.randint(5, 20)]
        texts[d] = words
    cut = {i: {tuple(w[k : k + 10]) for k in range(len(w) - 9)} for i, w in [*items.items(), *((~d, w) for d, w in texts.items())]}
    want = {(d, i): len(cut[~d] & cut[i]) for d in texts for i in items if cut[~d] & cut[i]}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.found_windows for r in dc.contaminated(documents([(d, " ".join(w)) for d, w in texts.items()]), table).collect()}
    assert got == want and len(want) > 40
