r"""Conversations as one training text each, built from Spark expressions alone.

Turns are sorted, adjacent turns of one role share a block, and marks set off
blocks and turns::

    <|turn|>user<|says|>first text<|part|>second text<|end|>

Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\|``, so no text
can contain a mark, and ``read_back`` restores every turn exactly.

The text also comes in segments that say whether a model should learn them.  Only
what the assistant says is learned, not the marks around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, PART, END = "<|turn|>", "<|says|>", "<|part|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Per conversation, its ``formatted`` text and the ``segments`` (text, learned) that make it up.

    Takes the columns ``turn``, ``role`` and ``text``; others are ignored.  Null roles
    and texts count as empty.  Turns with one number are sorted by role, then text;
    those without a number come first.  Repeated rows stay.  Rows without an id
    form one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    turn = F.struct(F.col("turn").alias("turn"), role, text)
    rows = turns.groupBy(id_column).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column, i: Column) -> Column:
        all_turns = F.col("turns")
        before, after = F.get(all_turns, i - 1)["role"], F.get(all_turns, i + 1)["role"]
        opens = F.when(before == t["role"], F.lit(PART)).otherwise(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS)))
        closes = F.when(after == t["role"], F.lit("")).otherwise(F.lit(END))
        return F.array(_segment(opens, F.lit(False)), _segment(escaped(t["text"]), t["role"] == LEARNED_ROLE), _segment(closes, F.lit(False)))

    parts = rows.select(id_column, F.flatten(F.transform("turns", segments)).alias("segments"))
    return parts.select(id_column, F.array_join("segments.text", "").alias("formatted"), "segments")


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def _mark(text: str) -> str:
    return text.replace("|", r"\|")


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they went in."""

    def turns(block: Column) -> Column:
        both = F.split(block, _mark(SAYS), -1)
        texts = F.split(F.regexp_replace(F.get(both, F.lit(1)), _mark(END) + r"\z", ""), _mark(PART), -1)
        return F.transform(texts, lambda t: F.struct(unescaped(F.get(both, F.lit(0))).alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, _mark(TURN), -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the learned text, both read back from the formatted text."""
    done = format_conversations(turns).withColumn("turns", read_back(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescaped(s["text"]))
    done = done.withColumn("learned", F.array_join(learned, ""))
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
