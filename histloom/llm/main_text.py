"""The main text of web pages.

A page is read as a row of words and tags.  Words score positive and tags negative; the
stretch with the highest sum is the main text.  One scan over the page finds it.

The scores come from pages that mark their own article.  A tag costs the more, the more
often it stands outside of articles, and words in links count by how often they do.  On a
page that marks its article, words beside it count against a stretch.

Parts that are never article text, such as menus, forms or reader comments, are known by
their element or by what their class or id says.  They are left out first and don't part
the text around them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histloom.llm.common import hashed_sample, table, unused_name

#: Pages read to learn the scores, about this many.
SAMPLE_PAGES = 5_000
#: Seen once more inside and outside than they were, so that rare tags get mild scores.
PRIOR = 5
MOST = 3.0
LEAST_COST = 0.001

#: Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
                   "hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text.
LEFT_OUT = frozenset("aside audio button canvas datalist dialog footer form head iframe input label menu nav noscript object script search select style svg "
                     "template textarea title video".split())
#: Elements that hold the article.
ARTICLES = frozenset(["article", "main"])
#: Elements whose class or id is not asked: it speaks of the whole page or article.
WHOLE = frozenset(["html", "body", *ARTICLES])
#: Words in a class or id that mark a part as something other than the article.
MARKS = frozenset("ad ads adsense advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
                  "masthead menu menus modal nav navbar navigation newsletter notice notices pagination popup promo promotion related respond share sharing "
                  "sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split())
MARK_ROLES = frozenset(["alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"])
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+(?![a-z])")
CELLS = frozenset(["td", "th", "br"])
#: Elements that an opening tag of the same kind, or of a block, ends.
SELF_CLOSING = {"p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
                "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}


@dataclass
class Block:
    """A block of text: its pieces, its words, those in links, and the tags since the block before.

    ``inside`` is the number of the article that holds it, from 1; else 0.
    """

    inside: int
    text: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0
    tags: Counter = field(default_factory=Counter)


def _named_otherwise(attributes: list[tuple[str, str | None]]) -> bool:
    return any(name in ("class", "id") and not MARKS.isdisjoint(w.lower() for w in WORD.findall(value or "")) for name, value in attributes)


def _marked(tag: str, attributes: list[tuple[str, str | None]], within: int) -> bool:
    """Whether an element is something other than article text."""
    if tag in LEFT_OUT or (tag == "header" and not within):
        return True
    if tag in WHOLE:
        return False
    for name, value in attributes:
        value = value or ""
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and "display:none" in value.replace(" ", "")):
            return True
        if name == "role" and value.lower() in MARK_ROLES:
            return True
    return _named_otherwise(attributes)


class _Page(HTMLParser):
    """Reads a page into blocks, without the parts that are left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # open elements, and whether each is left out
        self.count: Counter = Counter()  # open elements by name
        self.out = 0  # open elements that are left out
        self.blocks = [Block(0)]
        self.beside = Block(0)  # tags and words in links of the parts left out
        self.articles = 0

    def _within(self) -> int:
        return self.articles if any(self.count[a] for a in ARTICLES) else 0

    def _next_block(self) -> None:
        last = self.blocks[-1]
        if last.words:
            self.blocks.append(Block(self._within()))
        else:
            last.inside = self._within()
            last.text.clear()

    def _pop(self) -> None:
        tag, out = self.open.pop()
        self.count[tag] -= 1
        self.out -= out

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.open and tag in SELF_CLOSING.get(self.open[-1][0], ()):
            self._pop()
        if tag in ARTICLES and self.out and not self.articles and not _named_otherwise(attributes):
            # an element left open before the article must not swallow it
            self.open = [(t, False) for t, _ in self.open]
            self.out = 0
        marked = _marked(tag, attributes, self._within())
        if tag in ARTICLES and not self.out and not self._within():
            self.articles += 1
        if tag not in EMPTY:
            self.open.append((tag, marked))
            self.count[tag] += 1
            self.out += marked
        self._tag(tag)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # as browsers do, the slash is ignored

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()
        self._tag(tag)

    def _tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._next_block()
        if self.out:
            self.beside.tags[tag] += 1
            return
        self.blocks[-1].tags[tag] += 1
        if tag in CELLS:
            self.blocks[-1].text.append(" ")

    def handle_data(self, data: str) -> None:
        if self.out:
            if self.count["a"]:
                self.beside.linked += len(data.split())
        else:
            block = self.blocks[-1]
            words = len(data.split())
            block.text.append(data)
            block.words += words
            if self.count["a"]:
                block.linked += words


def read_page(html: str) -> _Page:
    page = _Page()
    page.feed(html)
    page.close()
    return page


@dataclass(frozen=True)
class Scores:
    """What a tag costs and what words are worth; ``linked`` is for words in links."""

    tags: dict[str, float]
    linked: float = 0.0
    other_tag: float = 0.5

    def of(self, block: Block, marked: bool) -> tuple[float, float]:
        """The cost of the tags before a block, and the worth of its words."""
        cost = sum(n * self.tags.get(tag, self.other_tag) for tag, n in block.tags.items())
        if marked and not block.inside:
            return cost, -float(block.words)
        return cost, block.words - block.linked + self.linked * block.linked


def main_text(html: str, scores: Scores) -> str:
    """The blocks of the best stretch, one to a line; empty if there is none."""
    page = read_page(html)
    best, start, total, first, last = 0.0, 0, 0.0, 0, 0
    for i, block in enumerate(page.blocks):
        cost, worth = scores.of(block, page.articles > 0)
        total -= cost
        if total <= 0:
            total, start = 0.0, i
        total += worth
        if total > best:
            best, first, last = total, start, i + 1
    found = page.blocks[first:last]
    if page.articles:
        # all blocks of an article in the stretch belong to it, however short
        held = {b.inside for b in found} - {0}
        found = [b for b in page.blocks if b.inside in held]
    lines = (" ".join("".join(b.text).split()) for b in found)
    return "\n".join(line for line in lines if line)


def learned_scores(pages: DataFrame, html_column: str = "html", most: int = SAMPLE_PAGES) -> Scores:
    """Scores from those of about ``most`` pages that mark their article."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                page = read_page(html or "")
                if page.articles:
                    for block in (*page.blocks, page.beside):
                        found.update({(tag, block.inside > 0): n for tag, n in block.tags.items() if tag in BLOCKS or tag in INLINE})
                        found["linked words", block.inside > 0] += block.linked
        rows = [(name, inside, n) for (name, inside), n in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.bool_(), pa.int64()))],
                                         names=["name", "inside", "n"])

    some = hashed_sample(pages.select(html_column), most, html_column)
    counts: Counter = Counter()
    # at most two rows for each name of an element
    for row in some.mapInArrow(count, "name string, inside boolean, n long").groupBy("name", "inside").agg(F.sum("n").alias("n")).collect():
        counts[row["name"], row["inside"]] = row["n"]

    def outside(name: str) -> float:
        return math.log((counts[name, False] + PRIOR) / (counts[name, True] + PRIOR))

    tags = {name: min(MOST, max(LEAST_COST, outside(name))) for name in {name for name, _ in counts} - {"linked words"}}
    return Scores(tags, max(-MOST, min(1.0, -outside("linked words"))))


#: Elements within a line of text.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup td th time tt u var wbr".split())


def extract_main_text(pages: DataFrame, html_column: str = "html", scores: Scores | None = None) -> DataFrame:
    """``pages`` with the main text in ``main_text``, empty where there is none or ``html`` is null.

    If the name is taken, the added column gets a leading underscore.
    """
    scores = scores or learned_scores(pages, html_column)
    (name,) = unused_name(pages, "main_text")
    at = pages.columns.index(html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html or "", scores) for html in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[str(i) for i in range(batch.num_columns + 1)])

    return pages.mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField(name, T.StringType())]))


def pages_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
