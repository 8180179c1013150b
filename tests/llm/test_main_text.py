from __future__ import annotations

import random

import pytest

from histloom.llm import main_text as mt

# a page made up for the test, with all that is not part of an article
BESIDE = {
    "top": '<header class="site"><h1>Daily Paper</h1><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></li></ul></nav><div id="cookie-notice">We use cookies</div>',
    "within": '<div class="ad">Buy now</div><aside>Read also</aside><form><label>Mail</label><input name=x><button>Send</button></form><script>var t = "</p>";</script><style>p{}</style>',
    "end": '<section id="comments"><article class="comment"><p>I was there too, and it was quite different from what is written here.</p></article></section>'
           '<div class="sidebar"><p>Most read today</p></div><footer>&copy; Paper</footer>',
}
TEXT = '<h1>Rain &amp; wind</h1><p>It rained\n all <b>day</b>,<br>and&nbsp;all <a href="/night">night</a>.<p>Then <i>a</i>\tstorm came.</p>{}<ul><li>One tree fell</li></ul><p>Fin.</p>'
LINES = "Rain & wind\nIt rained all day, and all night.\nThen a storm came.\nOne tree fell\nFin."
PAGE = f'<!DOCTYPE html><html><head><title>Rain</title></head><body class="has-sidebar">{BESIDE["top"]}{{}}{BESIDE["end"]}</body></html>'


@pytest.fixture(scope="module")
def scores(spark):
    pages = [(PAGE.format(f"<article>{TEXT.format(BESIDE['within'])}</article>"),)] * 30
    return mt.learned_scores(spark.createDataFrame(pages, "html string"))


@pytest.mark.parametrize("opening, closing", [("<article>", "</article>"), ('<main id="x">', "</main>"), ('<div class="story">', "</div>"), ("", ""),
                                              ('<div class="ad">never closed<article>', "</article>")])
def test_keeps_the_article_alone(scores, opening, closing):
    assert mt.main_text(PAGE.format(opening + TEXT.format(BESIDE["within"]) + closing), scores) == LINES


def test_prefers_the_stretch_with_most_words(scores):
    # without an article element, lists of links lose against prose
    links = "".join(f'<li><a href="/{i}">Older story number {i}</a></li>' for i in range(30))
    assert mt.main_text(f"<body><ul>{links}</ul><div><p>{'One plain sentence. ' * 9}</p></div><ul>{links}</ul></body>", scores) == " ".join(["One plain sentence."] * 9)


def test_stretch_is_the_best_of_all(scores):
    rng = random.Random(2)
    for _ in range(200):
        parts = [rng.choice(["<p>{}</p>", "<li><a href=x>{}</a></li>", "<table><tr><td>{}</td></tr></table>", "<ul><li></li><li></li></ul><div>{}</div>"]).format(
            " ".join(f"w{k}" for _ in range(rng.randint(1, 6)))) for k in range(rng.randint(1, 9))]
        html = "".join(parts)
        blocks = mt.read_page(html).blocks
        worth = [scores.of(b, False) for b in blocks]
        sums = {(i, j): sum(w for _, w in worth[i:j]) - sum(c for c, _ in worth[i + 1 : j]) for i in range(len(blocks)) for j in range(i + 1, len(blocks) + 1)}
        got, best = mt.main_text(html, scores), max(sums.values())
        found = ["\n".join(t for b in blocks[i:j] if (t := " ".join("".join(b.text).split()))) for (i, j), s in sums.items() if s > best - 1e-9]
        assert (got in found) if best > 0 else got == ""


def test_odd_pages(spark):
    pages = [(1, None, "x"), (2, "", None), (3, "plain words & more < 3", "x"), (4, "<article></article>", "x"), (5, "<p>" * 3000 + "deep" + "<div>" * 3000, "x"),
             (6, "<article><p>" + "word " * 200_000, "x"), (7, "<!-- <p>no</p> --><p>yes<script>never closed", "x"), (7, "</div></p>", "x")]
    got = mt.extract_main_text(spark.createDataFrame(pages, "page_id int, html string, main_text string"))
    assert got.columns == ["page_id", "html", "main_text", "_main_text"]
    assert sorted((r.page_id, r._main_text[:30]) for r in got.collect()) == [
        (1, ""), (2, ""), (3, "plain words & more < 3"), (4, ""), (5, "deep"), (6, "word word word word word word "), (7, ""), (7, "yes")]
    assert mt.extract_main_text(spark.createDataFrame([], "html string")).count() == 0
