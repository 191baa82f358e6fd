import time

import pytest

from ledgerline.llm.html import extract, features, main_text, standard_tree, text_blocks

#: Pages made up for the tests, with the text that a reader would call the article.
PAGES = [
    ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>"
     "<div class='ad'>Buy our lovely things now.</div><article><h1>Rain &amp; wind</h1><p>It  rained\nall <b>day</b>.<br>Then it stopped.</p><p>End.</p></article>"
     "<footer>&copy; 2020 somebody</footer></body></html>", "Rain & wind It rained all day. Then it stopped. End."),
    ("<body><header><h2>Daily Paper</h2></header><div id=\"cookie-notice\">We use cookies to follow you around.</div><main><p>One &lt;tag&gt; &#233;t&eacute;.</p>"
     "<aside>Read this too</aside><p>Two.</p><form><p>Subscribe to our letter</p><input value='>'></form></main>"
     "<section class='comments'><p>First! What a great read this was, thank you very much for it.</p></section>", "One <tag> été. Two."),
    ("<article><p>Cut <a href='x'>short</a> <scr", "Cut short"),
    ("<script>var t='</p><article><p>no</p>';</script><!-- <p>no</p> --><article><header><h1>Title</h1></header><p>a<p>b</article>", "Title a b"),
    ("<article><p>1 < 2 and R&D &unknown; stay</p></article>", "1 < 2 and R&D &unknown; stay"),
    (None, ""), ("", ""), ("<p></p>", ""), ("<nav><a href=x>menu</a></nav>", ""),
    ("<article>" + "<p>long text here</p>" * 20000, " ".join(["long text here"] * 20000)),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_main_text(page, text):
    assert main_text(page, standard_tree()) == text


def test_extract_keeps_every_row(spark):
    rows = [(i, None, page, "clash") for i, (page, _) in enumerate(PAGES)] * 2
    got = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted((i, t) for i, (_, t) in enumerate(PAGES * 1) for _ in range(2))
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<head><title>T</title><meta name=x><body><article><p>A head without an end tag.</p></article>", "A head without an end tag."),
    ("<article><p>First words here.</p><p><a href=x>Only a link</a></p><p>Last words.</p></article>", "First words here. Only a link Last words."),
    ("<article><p class='share-price'>Shares rose.</p><p class='big ad'>Buy!</p><p>They fell.</p></article>", "Shares rose. They fell."),
    ("<article><p title=it's>It is.</p></article>", "It is."),
    ("<article><p class=ad>Buy!<p>An open paragraph ends here.<ul><li class=promo>Buy more!<li>An item</ul></article>", "An open paragraph ends here. An item"),
    ("<article><svg><p>A drawing left open hides nothing.</p></article>", "A drawing left open hides nothing."),
    ("<div><ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About us</a></ul></div><div><h1>Rain comes</h1><p>" + "It rained on the old town all day long. " * 5
     + "</p></div>", "Rain comes " + " ".join(["It rained on the old town all day long."] * 5)),
])
def test_ordinary_but_untidy_pages(page, text):
    assert main_text(page, standard_tree()) == text


@pytest.mark.parametrize("page", ["<script " * 40_000 + '"', "<svg>" * 40_000, "<b>" * 20_000 + "</i>" * 20_000, "<p x='" * 40_000])
def test_odd_pages_take_linear_time(page):
    start = time.process_time()
    main_text(page, standard_tree())
    assert time.process_time() - start < 5


def test_tree_beats_the_place_alone():
    """On pages without an element for the article only word counts and link densities tell menus from text."""
    page = "<div>" + "<p><a href=x>menu entry</a></p>" * 5 + "</div><div>" + f"<p>{'some words of running text ' * 6}</p>" * 5 + "</div>"
    blocks = text_blocks(page)
    labels = [False] * 5 + [True] * 5
    tree = standard_tree().predict(features(blocks)).tolist()
    assert sum(a == b for a, b in zip(tree, labels)) > sum((not b.aside) == y for b, y in zip(blocks, labels))
