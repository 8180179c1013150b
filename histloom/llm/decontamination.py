"""Documents that contain benchmark items, also with other names, numbers or units.

Words become a template: names, numbers and units turn into typed slots, the rest
into plain lower-case words.  Windows of template words are hashed and joined with
those of the benchmark.  Where windows match, the values in the slots are compared:
values that are equal in the item must be equal in the document, and different ones
different.  That tells a question asked again with new values from chance.

A copy may be written in capitals, as a title or without any.  So items, and texts with many
capitals, are also compared in small letters, where names are plain words.  Windows that many
items share are stock phrases and left out.

Items that are short, stock phrases throughout, or mostly names, numbers and units, have no window that tells
enough.  They are looked for as a whole: all plain words and kinds of slots must agree,
and either the values are the same or the item has enough other words to be known by.

All of it is DataFrame expressions.  The document side of the join is never moved
while the benchmark's windows are few enough to send to every task.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histloom.llm.common import sent_if_small, stored, table

WINDOW_WORDS = 10
#: Plain words that a benchmark window needs to count.
MIN_PLAIN_WORDS = 6
NAME, NUMBER, UNIT = "\x02", "\x03", "\x04"
UNITS = ("km|m|cm|mm|miles?|feet|foot|inch|inches|yards?|kg|g|mg|lbs?|pounds?|ounces?|tons?|l|ml|litres?|liters?|gallons?|seconds?|minutes?|hours?|days?|"
         "weeks?|months?|years?|dollars?|cents?|euros?|usd|eur|gbp|percent|degrees?|mph|kmh|volts?|watts?|joules?")
#: A window that more items than this have is a stock phrase, which tells nothing about any of them.
FEW_ITEMS = 5
#: Capitals with at most one other word between them, as in text written in capitals or as a title.
CAPITALS = r"(?:\p{Lu}\S{0,40}\s+(?:\p{Ll}\S{0,40}\s+)?){4}"
MAX_INT = (1 << 31) - 1


def _by_first_letter(words: str) -> str:
    """The same alternatives, grouped so that a word is compared only with those that start alike."""
    groups = groupby(sorted(words.split("|")), key=lambda w: w[0])
    return "|".join(f"{first}(?:{'|'.join(w[1:] for w in alike)})" for first, alike in groups)


def plain_words(text: Column) -> Column:
    """The text with one space between words."""
    # a single space stays as it is, so that most words need no replacement
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " "))


def template_words(text: Column, any_capital: bool = False) -> Column:
    """One template word for each word of ``plain_words``.

    A capital only makes a name within a sentence; with ``any_capital`` it always does,
    so that a word does not depend on the one before it.
    """
    # each pattern starts with the space before a word, so that it is tried once a word
    text = F.concat(F.lit(" "), text)
    text = F.regexp_replace(text, r" \p{Lu}[^ ]*" if any_capital else r" (?<=[^.!?:] )\p{Lu}[^ ]*", " " + NAME)
    text = F.regexp_replace(text, r" [^ 0-9]*+[0-9][^ ]*", " " + NUMBER)
    text = F.regexp_replace(F.lower(text), rf" (?:{_by_first_letter(UNITS)})(?=[.,;:!?]?(?: |$))", " " + UNIT)
    text = F.regexp_replace(text, r"\p{Punct}+", "")
    return F.split(F.substring(text, 2, MAX_INT), " ")


def windows(words: Column, size: int) -> Column:
    """Hash of each window of an array of hashed words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def _pattern(values: Column) -> Column:
    """For each value, where it first occurs: alike for two lists that repeat values alike."""
    return F.transform(values, lambda v: F.array_position(values, v))


def _either_case(texts: DataFrame, also_small: Column) -> DataFrame:
    """``texts`` (id, text), and where ``also_small`` holds also in small letters, under an id of (id, small)."""
    small = texts.where(also_small).select("id", F.lower("text").alias("text"), F.lit(True).alias("small"))
    both = texts.withColumn("small", F.lit(False)).unionByName(small)
    return both.select(F.struct("id", "small").alias("id"), "text")


def _split(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", plain_words(F.col("text"))).withColumn("template", template_words(F.col("text")))


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _found_windows(texts: DataFrame, size: int) -> DataFrame:
    hashed = texts.select("id", _hashed(template_words(plain_words(F.col("text")))).alias("words"))
    return hashed.select("id", F.posexplode(windows(F.col("words"), size)).alias("at", "window"))


def _slot_values(words: str, template: str) -> Column:
    value = F.transform(words, lambda w: F.regexp_replace(w, r"[\p{Punct}]+$", ""))
    return F.filter(value, lambda _, i: F.array_contains(F.array(*map(F.lit, (NAME, NUMBER, UNIT))), F.get(template, i)))


def _whole_items(texts: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Rows (id, item, at) of the places where a text has all of an item.

    The first words of an item, up to ``size``, are joined by their hash; the rest is compared there.
    """
    def cut(rows: DataFrame) -> DataFrame:
        text = plain_words(F.col("text"))
        return rows.select("id", F.split(text, " ").alias("words"), template_words(text, any_capital=True).alias("template"))

    known = cut(items).where(F.exists("template", lambda w: w != "")).select(
        F.col("id.id").alias("item"), F.col("words").alias("item_words"), F.col("template").alias("item_template"), F.size("words").alias("n"))
    known = stored(known.withColumn("window", F.xxhash64(F.slice(_hashed(F.col("item_template")), F.lit(1), F.least("n", F.lit(size))))), "whole-items")
    lengths = [r.n for r in known.select(F.least("n", F.lit(size)).alias("n")).distinct().collect()]  # at most ``size`` rows
    if not lengths:
        return texts.sparkSession.createDataFrame([], T.StructType([texts.schema["id"], T.StructField("item", known.schema["item"].dataType),
                                                                    T.StructField("at", T.IntegerType())]))
    wanted = stored(known.select("window", "n").distinct(), "whole-windows")
    each = F.concat(*(F.transform(windows(F.col("hashed"), k), lambda w, i: F.struct(i.alias("at"), w.alias("window"))) for k in lengths))
    found = cut(texts).select("id", _hashed(F.col("template")).alias("hashed")).select("id", F.explode(each).alias("place")).select("id", "place.*")
    places = stored(found.join(sent_if_small(wanted), "window").groupBy("id").agg(F.collect_set(F.struct("at", "window", "n")).alias("places")), "whole-places")
    there = cut(texts.join(sent_if_small(places.select("id")), "id", "left_semi")).join(places, "id")
    there = there.select("id", "words", "template", F.explode("places").alias("place"))
    there = there.select("id", "place.*", *(F.slice(c, F.col("place.at") + 1, F.col("place.n")).alias(c) for c in ("words", "template")))
    both = there.join(sent_if_small(known), ["window", "n"]).where("template = item_template")
    telling = F.size(F.filter("template", lambda w: ~F.array_contains(F.array(*map(F.lit, (NAME, NUMBER, ""))), w)))
    both = both.withColumns({"here": _slot_values("words", "template"), "there": _slot_values("item_words", "template")})
    again = (telling >= MIN_PLAIN_WORDS) & (_pattern(F.col("here")) == _pattern(F.col("there")))
    return both.where((F.col("here") == F.col("there")) | again).select("id", "item", "at")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Pairs of document and benchmark item that share at least one consistent, telling window.

    Returns ``doc_id``, ``item_id``, the number of the item's telling windows found and of
    all it has, and the document's first matching word, from 0.  An item that is looked for
    as a whole has one window.  Rows without an id or text match nothing, nor do items without
    a letter or digit.  Rows with one id count as one.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")).where("id is not null and text is not null").distinct()
    every = F.lit(True)
    cut = _split(_either_case(items, every))
    cut = cut.select(F.col("id.id").alias("item"), "id.small", F.split("text", " ").alias("item_words"), "template",
                     F.posexplode(windows(_hashed(F.col("template")), size)).alias("item_at", "window"))
    slots = F.array(*map(F.lit, (NAME, NUMBER, UNIT, "")))
    plain = F.filter(F.slice("template", F.col("item_at") + 1, size), lambda w: ~F.array_contains(slots, w))
    # names are plain words in small letters; they don't make a window telling
    told = F.min("small").over(Window.partitionBy("item", "item_at"))
    cut = cut.where(F.size(plain) >= MIN_PLAIN_WORDS).withColumn("told", told).where("not told")
    cut = stored(cut.select("item", "item_at", "window", F.slice("item_words", F.col("item_at") + 1, size).alias("item_words")).distinct(), "item-windows")
    wanted = stored(cut.groupBy("window").agg(F.countDistinct("item").alias("items")).where(F.col("items") <= FEW_ITEMS).select("window"), "windows")
    known = stored(cut.join(sent_if_small(wanted), "window", "left_semi"), "items")

    cased = _either_case(texts, F.col("text").rlike(CAPITALS))
    found = _found_windows(cased, size).join(sent_if_small(wanted), "window")
    places = stored(found.groupBy("id").agg(F.collect_set(F.struct("at", "window")).alias("places")), "places")
    matched = _either_case(texts.join(sent_if_small(places.select("id.id").distinct()), "id", "left_semi"), every)
    words = _split(matched).join(places, "id").select(
        "id", F.split("text", " ").alias("words"), "template", F.explode("places").alias("place"))
    words = words.select("id", "place.at", "place.window", *(F.slice(c, F.col("place.at") + 1, size).alias(c) for c in ("words", "template")))
    both = words.join(sent_if_small(known), "window")

    same = both.withColumns({"here": _slot_values("words", "template"), "there": _slot_values("item_words", "template")}).where(_pattern(F.col("here")) == _pattern(F.col("there")))
    total = known.groupBy("item").agg(F.countDistinct("item_at").alias("item_windows"))
    pairs = same.groupBy("id.id", "item").agg(F.countDistinct("item_at").alias("found_windows"), F.min("at").cast("long").alias("first_word"))
    pairs = pairs.join(sent_if_small(total), "item").select("id", "item", "found_windows", "item_windows", "first_word")
    others = stored(items.join(sent_if_small(total.select(F.col("item").alias("id"))), "id", "left_anti"), "other-items")
    if not others.isEmpty():
        one = F.lit(1).cast("long")
        whole = _whole_items(_either_case(texts, every), _either_case(others, every), size)
        whole = whole.groupBy("id.id", "item").agg(F.min("at").cast("long").alias("first_word"))
        pairs = pairs.unionByName(whole.withColumns({"found_windows": one, "item_windows": one}))
    return pairs.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "found_windows", "item_windows", "first_word")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and how much of it was found."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
