"""Groups of documents whose sets of word shingles overlap strongly.

Two documents link when the Jaccard similarity of their sets reaches a
percentage; a group is what links connect.  No link is missed:

- Sets are sorted into size bands.  Linked sets lie in one band or in two
  neighbouring ones, so each set signs for its own band and for the next.
- Within a band, linked sets differ in at most ``k`` shingles.  The domain of
  shingle hashes is cut into more than ``k`` parts, so some parts hold the same
  shingles in both sets.  Each subset of parts that may be such a one gives a
  signature.  Small sets use subsets of two parts, larger ones single parts.
- Only sets that share a signature are compared.  Each set has a short bitmap that shows
  how many shingles it lacks of another at least.  Exact counts decide on the pairs that
  are left, so the shingles of few sets have to move.

A signature may belong to thousands of near copies.  They are not compared pair by
pair.  First the members are compared with one pivot, the one with the most company,
then with a few.  Sets that are not connected then must also share one of their rarest
shingles, which leaves few candidates.  These are compared with more pivots each round,
until the members of each group are connected or all have been tried.  Equal sets count
as one member throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histloom.llm.common import Steps, WordNumbers, looked_up, mixed, sent_if_small, stored, table, utf8_values
from histloom.llm.components import connected
from histloom.llm.substring_dedup import window_numbers

SHINGLE_WORDS = 4
PERCENT = 85
#: Sets that may differ in no more shingles than this sign with pairs of parts.
PAIRED_PARTS = 3
#: The second round tries so many pivots, which compares all members of a small group.
FEW_PIVOTS = 16
#: Each later round tries this many times the pivots of the one before.
PIVOT_GROWTH = 4
#: Bits of a set's bitmap, as a power of two.
BITMAP_POWER = 11


def shingles(text: bytes, size: int, numbers: WordNumbers) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; of all its words if they are fewer."""
    words = numbers.array(text.lower().split())
    if len(words) == 0:
        return words
    if len(words) < size:
        return mixed(window_numbers(words, len(words)), len(words))
    return np.unique(window_numbers(words, size))


@lru_cache(maxsize=100_000)
def band_top(size: int, percent: int) -> int:
    """The largest set size in the band of ``size``."""
    low = 1
    while low * 100 // percent < size:
        low = low * 100 // percent + 1
    return low * 100 // percent


@lru_cache(maxsize=10_000)
def _part_edges(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set; two sets of at least ``percent`` similarity share one."""
    n, found = len(members), []
    total = np.r_[np.uint64(0), np.cumsum(mixed(members, 1))]
    own = band_top(n, percent)
    for top in (own, band_top(own + 1, percent)):
        differ = 2 * top * (100 - percent) // (100 + percent)
        # from the sets that are similar enough to this one it differs in no more than
        mine = (n + min(top, n * 100 // percent)) * (100 - percent) // (100 + percent)
        paired = differ <= PAIRED_PARTS
        parts = 1 if differ == 0 else differ + 2 if paired else differ + 3 + differ // 32
        edges = np.r_[0, np.searchsorted(members, _part_edges(parts)), n]
        content = mixed(total[edges[1:]] - total[edges[:-1]], np.arange(parts, dtype=np.uint64))
        if paired and differ:
            first, second = np.array(list(combinations(range(parts), 2))).T
            content = mixed(content[first], content[second])
        elif not paired:
            # parts without shingles agree by chance; they are only needed where so many are empty
            # that they may be all that two linked sets have in common
            full = edges[1:] > edges[:-1]
            if parts - full.sum() < parts - mine:
                content = content[full]
        found.append(mixed(content, top))
    return np.concatenate(found)


def _set_number(members: np.ndarray) -> int:
    return int(mixed(np.sum(mixed(members, 2), keepdims=True), len(members)).view(np.int64)[0])


def bitmap(members: np.ndarray) -> np.ndarray:
    """A bit for each shingle, several of which may share one."""
    bits = np.zeros(1 << BITMAP_POWER, np.uint8)
    bits[mixed(members, 3) >> np.uint64(64 - BITMAP_POWER)] = 1
    return np.packbits(bits).view(np.int64)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            sets = [shingles(t, size, numbers) for t in utf8_values(batch.column(1))]
            counts = pa.array([len(s) for s in sets], pa.int64())
            of = pa.array([_set_number(s) if len(s) else None for s in sets], pa.int64())
            bits = pa.array([bitmap(s) if len(s) else None for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, of, bits], names=["id", "n", "set", "bits"])

    return run


def _sign(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, seen = WordNumbers(), set()
        for batch in batches:
            if len(seen) > WordNumbers.LIMIT:
                seen.clear()
            signs, owners, sizes = [np.zeros(0, np.uint64)], [], []
            for text in utf8_values(batch.column(0)):
                members = shingles(text, size, numbers)
                if len(members) and (owner := _set_number(members)) not in seen:
                    seen.add(owner)
                    signs.append(signatures(members, percent))
                    owners.append(owner)
                    sizes.append(len(members))
            times = np.array([len(s) for s in signs[1:]], np.int64)
            columns = [np.concatenate(signs).view(np.int64), np.repeat(np.array(owners, np.int64), times),
                       np.repeat(np.array(sizes, np.int32), times)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["sign", "set", "n"])

    return run


def _members(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            sets = [shingles(t, size, numbers) for t in utf8_values(batch.column(1))]
            # rows with the same id may have other texts
            found = [(of, s.view(np.int64)) for of, s in zip(batch.column(0).to_pylist(), sets) if len(s) and _set_number(s) == of]
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(columns, names=["set", "members"])

    return run


def _possible(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of sets that may be similar enough, by their ``bitmaps`` (set, n, bits).

    A bit that only one set has stands for at least one shingle that the other lacks.
    """
    left, right = (bitmaps.select(F.col("set").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab")

    def lacking(here: str, there: str) -> Column:
        alone = F.zip_with(here, there, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.aggregate(alone, F.lit(0), lambda total, n: total + n)

    most = F.least(F.col("n_a") - lacking("bits_a", "bits_b"), F.col("n_b") - lacking("bits_b", "bits_a"))
    near = pairs.join(left, "a").join(right, "b").withColumn("most", most)
    return near.where(F.col("most") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b").distinct()


def _linked(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of sets that are similar enough, by exact counts."""
    left, right = (members.select(F.col("set").alias(c), F.col("members").alias(f"in_{c}")) for c in "ab")
    both = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b").distinct()


def _rare_groups(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Rows like those of signatures, for the rarest shingles of ``sets`` (set, n).

    Sets of at least ``percent`` similarity share one of their first shingles, the
    rarest first, where "first" leaves out as many as they must have in common less one.
    """
    each = members.join(sets, "set").select("set", "n", F.explode("members").alias("sign")).repartition("sign").distinct()
    each = each.withColumn("company", F.count("*").over(Window.partitionBy("sign")))
    # shingles that only one set has come first in its order; they are counted but need not move
    rare = each.where("company > 1").groupBy("set", "n").agg(F.sort_array(F.collect_list(F.struct("company", "sign"))).alias("rare"))
    rare = rare.withColumn("own", (F.col("n") - F.size("rare")).cast("long"))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1 - F.col("own")
    rare = rare.select("set", "n", "own", F.posexplode(F.slice("rare", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))).alias("at", "rare"))
    return rare.select("rare.sign", "set", "n", "own", (F.col("own") + F.col("at")).cast("int").alias("at"), "rare.company")


def _unconnected(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of signatures whose members are not all connected yet, each with its ``root``."""
    same = Window.partitionBy("sign")
    joined = rows.drop("root").join(roots, F.col("set") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set"))
    return joined.withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same)}).where("low < high").drop("low", "high", "node")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_shingles`` and ``group``, the smallest id that links lead to.

    Letters A-Z count as a-z.  A text without words has no shingles and is its
    own group.  Equal sets link whatever their ids; a row without an id joins no group
    and gets a null ``group``.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = texts.where("id is not null")
    described = stored(texts.mapInArrow(_describe(size), "id long, n long, set long, bits array<long>"), "sets")
    owners = described.where("id is not null and set is not null").groupBy("set").agg(F.min("id").alias("id"))

    steps = Steps()
    same = Window.partitionBy("sign")
    signed = known.select("text").mapInArrow(_sign(size, percent), "sign long, set long, n int")
    shared = signed.withColumns({"low": F.min("set").over(same), "high": F.max("set").over(same)})
    shared = shared.where("low < high").select("sign", "set", "n").distinct()
    open_rows = steps.stored(shared.withColumn("company", F.count("*").over(same)), "shared")
    rank = Window.partitionBy("set")
    open_rows = open_rows.withColumns({"company": F.sum("company").over(rank), "own": F.lit(0).cast("long"), "at": F.lit(0), "root": F.col("set")})
    open_rows = steps.stored(open_rows, "shared")

    ids = steps.stored(open_rows.select("set").distinct().join(owners, "set"), "candidates")
    bitmaps = steps.stored(described.join(sent_if_small(ids), ["id", "set"]).select("set", "n", "bits"), "bitmaps")

    def members(sets: DataFrame) -> DataFrame:
        wanted = sent_if_small(steps.stored(ids.join(sets.distinct(), "set"), "wanted"))
        found = known.join(wanted, "id").select("set", "text").mapInArrow(_members(size), "set long, members array<long>")
        return steps.stored(found, "members")

    links, roots, pivots = None, None, 1
    while not open_rows.isEmpty():
        place = F.row_number().over(same.orderBy(F.desc("company"), "set"))
        ranked = steps.stored(open_rows.withColumn("place", place), "ranked")
        chosen = ranked.where(F.col("place") <= pivots).select(
            "sign", *(F.col(c).alias(f"{c}_b") for c in ("set", "n", "own", "at", "root", "place")))
        # they have at most so much in common: without what only one has, and from their first common shingle on
        most = F.least((F.col("n") + F.col("n_b") - F.col("own") - F.col("own_b")) / 2, F.col("n") - F.col("at"), F.col("n_b") - F.col("at_b"))
        alike = (F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent) & (most * (100 + percent) >= (F.col("n") + F.col("n_b")) * percent)
        pairs = ranked.join(chosen, "sign").where((F.col("place") > F.col("place_b")) & (F.col("root") != F.col("root_b")) & alike)
        pairs = steps.stored(pairs.select(F.least("set", "set_b").alias("a"), F.greatest("set", "set_b").alias("b")).distinct(), "pairs")
        possible = steps.stored(_possible(pairs, bitmaps, percent), "possible")
        if roots is None or not possible.isEmpty():
            of = members(possible.select(F.explode(F.array("a", "b")).alias("set")))
            found = steps.stored(_linked(possible, of, percent), f"linked-{pivots}")
            links = found if links is None else links.union(found)
            roots = connected(links, steps)
        rest = steps.stored(_unconnected(ranked.where(F.col("place") > pivots).drop("place"), roots), "shared")
        if pivots == FEW_PIVOTS and not rest.isEmpty():
            # many members of a signature may be alike but not linked; their rare shingles tell them apart
            sets = steps.stored(rest.select("set", "n").distinct(), "rest")
            rare = steps.stored(_rare_groups(sets, members(sets.select("set")), percent), "rare")
            rest = steps.stored(_unconnected(rare, roots), "shared")
        open_rows, pivots = rest, max(FEW_PIVOTS, pivots * PIVOT_GROWTH)

    groups = owners.select("set", F.col("id").alias("group"))
    if roots is not None:
        sets = stored(owners.join(roots, F.col("set") == F.col("node")).select("set", "id", "root"), "linked-sets")
        first = sets.groupBy("root").agg(F.min("id").alias("group"))
        groups = owners.join(looked_up(sets, "root", first).select("set", "group"), "set", "left").select("set", F.coalesce("group", "id").alias("group"))
    found = looked_up(described.drop("bits"), "set", stored(groups, "groups"))
    steps.drop_all(docs.sparkSession)
    return found.select("id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("group", "id")).alias("group"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of shingles and the smallest document that links lead to."""
    groups = similar_groups(table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"))
