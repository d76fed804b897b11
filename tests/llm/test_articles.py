import random
import time

import pytest

from adlens.llm.articles import extract_articles, learn_weights, main_text, tokens

# Pages made up for the tests.
ARTICLE = "<h1>A title</h1><p>First <b>bold</b>ly &amp; so&nbsp;on.<br>Next</p>\n<p><i>Unclosed<p>Last &lt;b&gt; é."
TEXT = "A title First boldly & so on. Next Unclosed Last <b> é."
PAGE = ("<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t='</p> word word';</script></head>"
        "<body class='has-comments'><nav><ul><li><a href='/'>Home page of ours</a></ul></nav><!-- x > y -->"
        "<div class=\"top ad\">Buy a very long advert with many more words than the article has, all of it unwanted.</div>"
        "{}<section id=comments><p>Nice post, said a reader at great length, with words and words.</p></section>"
        "<form>Mail <input value='a>b'></form><footer>&copy; us</footer></body></html>")


@pytest.fixture(scope="module")
def weights(spark):
    pages = spark.createDataFrame([(PAGE.format(f"<article>{ARTICLE}</article>") + f"<!--{i}-->",) for i in range(20)], "html string")
    return learn_weights(pages)


def test_article_is_found_with_and_without_its_element(weights):
    assert main_text(PAGE.format(f"<article>{ARTICLE}</article>"), weights) == TEXT
    assert main_text(PAGE.format(f"<div class='with-sidebar'><main>{ARTICLE}</main></div>"), weights) == TEXT
    assert main_text(PAGE.format(f"<div class=story>{ARTICLE}</div>"), weights) == TEXT
    assert main_text(PAGE.format("<article><h1>Ly.</h1></article>"), weights) == "Ly."


def test_notices_inside_the_article_are_cut_out(weights):
    inner = ARTICLE.replace("<p>Last", "<aside>Read also</aside><div class='cookie-notice'>We use <b>cookies</b></div><p>Last")
    assert main_text(PAGE.format(f"<article>{inner}</article>"), weights) == TEXT


@pytest.mark.parametrize("name", ["no-sidebar", "has-sidebar", "ad-free", "social-science"])
def test_names_that_only_mention_an_aside_keep_their_text(weights, name):
    assert main_text(PAGE.format(f"<article><div class='{name}'>{ARTICLE}</div></article>"), weights) == TEXT
    assert main_text(PAGE.format(f"<div class='{name}'>{ARTICLE}</div>"), weights) == TEXT


def test_the_stretch_is_the_best_of_all():
    costs = {"p": -2.5, "div": -4.0, "li": -1.5}
    rng = random.Random(3)
    for _ in range(200):
        page = [(f"<{t}>", costs[t]) if (t := rng.choice(["p", "div", "li", ""])) else (f" w{rng.randrange(99)} x ", 2.0)
                for _ in range(rng.randrange(1, 14))]
        got = main_text("".join(h for h, _ in page), costs)
        sums = {}
        for i in range(len(page)):
            for j in range(i, len(page) + 1):
                text = " ".join(" ".join(h for h, s in page[i:j] if s > 0).split())
                sums[text] = max(sums.get(text, -99), sum(s for _, s in page[i:j]))
        assert not any(sums) or sums[got] == pytest.approx(max(sums.values())), page


@pytest.mark.parametrize("piece", ["<a", "<a b", "<a '", "<a \"<b '", "</a <!", "<script"])
def test_broken_tags_take_linear_time(weights, piece):
    began = time.process_time()
    main_text("words " + piece * 100_000, weights)
    assert time.process_time() - began < 5


def test_odd_markup(weights):
    assert [main_text(h, weights) for h in (None, "", "   ", "<p></p>", "<script>x", "<!-- open")] == [""] * 6
    assert main_text("plain words", weights) == "plain words"
    assert main_text("<nav>never closed <p>words go on", weights) == "never closed words go on"
    assert main_text("a < b and <a title=\"x>y\">c</a> <a title=\"z>d", weights) == "a < b and c d"
    assert len(tokens("<div>" * 50_000)) == 50_000


def test_rows_keep_their_columns(spark, weights):
    pages = spark.createDataFrame([(1, "<p>a b", "old"), (None, None, None)], "page_id long, html string, text string")
    assert {(r.page_id, r.text) for r in extract_articles(pages, weights).collect()} == {(1, "a b"), (None, "")}
    assert extract_articles(pages.limit(0), {}).count() == 0
    assert learn_weights(pages) == {}
