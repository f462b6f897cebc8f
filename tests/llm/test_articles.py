"""Main texts of made-up pages."""

import pytest

from tickbars.llm.articles import extract, learn_weights, main_text

#: A made-up page with everything that is not main text around and inside the article.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t="</p><article>";</script></head>
<body class="has-sidebar"><header><h2>Daily paper</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site, as all do.</div><!-- <p>old</p> --><div>Ten more words of something that stands outside all of it</div>
{open}<h1>A  title</h1><p>First &amp; <b>bold</b>er,<br>next&nbsp;line &lt;tag&gt; 2 < 3.<p>Second
 paragraph<ul><li>one<li><a title="a > b">two</a></ul><div class="ad">Buy</div><form>Your name <input></form>
<p>Last.</p><div id="comments"><article class="comment"><p>I disagree with every word of this.</p></article></div>{close}
<aside>Also read</aside><footer>&copy; 2024</footer></body></html>"""
TEXT = "A title\n\nFirst & bolder, next line <tag> 2 < 3.\n\nSecond paragraph\n\none\n\ntwo\n\nLast."


@pytest.fixture(scope="module")
def pages(spark):
    marked = PAGE.format(open="<article>", close="</article>")
    rows = [(i, f"http://a/{i}", marked) for i in range(30)]
    rows += [(30, None, None), (31, "", ""), (32, "u", "plain words"), (33, "u", "<p>" + "long " * 50000), (34, "u", "<div class='x"),
             (35, "u", "<script>never closed"), (36, "u", marked[: marked.index("Last.") + 5]), (36, "u", "<p>twice</p>")]
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], "page_id long, url string, html string, text string, n_chars string")


def test_main_text_of_marked_and_odd_pages(pages):
    rows = extract(pages, learn_weights(pages)).collect()
    texts = {r.page_id: r.text for r in rows}
    assert len(rows) == 38 and {texts[i] for i in range(30)} == {TEXT}
    assert [texts[i] for i in (30, 31, 32, 34, 35)] == ["", "", "plain words", "", ""]
    assert texts[33] == ("long " * 50000).strip()
    assert sorted(r.text for r in rows if r.page_id == 36) == [TEXT, "twice"]
    assert all(r.n_chars == len(r.text) for r in rows)


def test_weights_find_text_that_is_not_marked(pages):
    weights = learn_weights(pages)
    assert weights["article"] < -10 and weights["p"] == 0
    page = "<body><section><h1>Head</h1>" + "<p>Some words of a story.</p>" * 5 + "</section></body>"
    assert main_text(page, weights) == "\n\n".join(["Head", *["Some words of a story."] * 5])


def test_no_pages(pages):
    none = pages.limit(0)
    assert learn_weights(none) == {} and extract(none, {}).collect() == []
