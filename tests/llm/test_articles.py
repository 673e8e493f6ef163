"""Main text of web pages. All pages are made up for the tests."""

import pytest

from stepwise.llm.articles import SURGE, between_surge_and_dive, main_text, main_text_of

STORY = "The ferry left the harbour at noon and the gulls followed it for an hour, as they do every day in June."
MORE = "Nobody on board had seen the lighthouse so close before; the captain slowed down and let them look at it."


def test_marked_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>Ferry</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
    <body class="with-sidebar"><header><h2>The Daily Wave</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="cookie-notice">{MORE}</div>
    <article><header><h1>Ferry &amp; gulls</h1></header><p>{STORY}<p><b>Short.</b>
    <aside>{MORE}</aside><div class="adBox"><p>{MORE}</p></div><form><label>Mail</label></form>
    <p>One<br>two&nbsp; three<!-- {MORE} --></p><section id="comments"><article><p>{MORE}</p></article></section></article>
    <p>{MORE}</p><footer>&copy; Wave</footer></body></html>"""
    assert main_text(page) == f"Ferry & gulls\n{STORY}\nShort.\nOne two three"


def test_unmarked_page_by_its_line_lengths():
    menu = "".join(f"<div><a href='/{i}'>A rather long label of the section with number {i}</a></div>" for i in range(9))
    page = f"<body>{menu}<div>{STORY}</div><div>Yes.</div><div>{MORE}</div>{menu}</body>"
    assert main_text(page) == f"{STORY}\nYes.\n{MORE}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup  at\nall", "no markup at all"),
        ("<article></article><footer>x</footer>", ""),
        ("<nav>only a menu</nav>", ""),
        ("<article><p>cut off in the mid", "cut off in the mid"),
        ("<article><p>a</p><script>never closed", "a"),
        ("</div></p><article>a < b &lt;i&gt; &#233;</article>", "a < b <i> é"),
        ("<main><p>intro</p><article><p>a</p></article></main>", "a"),
        ("<article><table><tr><td>1</td><td>2</td></tr></table></article>", "1\n2"),
    ],
)
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_long_and_deep_pages():
    assert main_text("<article>" + "<p>word</p>" * 50_000) == "\n".join(["word"] * 50_000)
    assert main_text("<div>" * 20_000 + "deep" + "</span></div>" * 20_000) == "deep"


def test_lines_between_surge_and_dive():
    full = [5, 0, 0, 0, SURGE, 0, 3, SURGE, 0, 0, 0, 9]
    kept = between_surge_and_dive(full)
    assert [i for i, k in enumerate(kept) if k] == [4, 5, 6, 7]
    assert between_surge_and_dive([]) == []
    assert between_surge_and_dive([0, 4, 0, 0, 0, 2]) == [False, True, False, False, False, False]


def test_column_of_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>"), (1, "<p>a</p>"), (2, None)], "page_id long, html string")
    found = pages.select("page_id", main_text_of("html").alias("text")).collect()
    assert sorted(map(tuple, found)) == [(1, "a"), (1, "a"), (2, "")]
    assert pages.limit(0).select(main_text_of("html")).collect() == []
