"""Article texts of made-up pages."""

import time

from ledgerflow.llm.extraction import extract, main_text

LONG = "Some words of the article, which go on for a while. They have marks, too."


def test_semantic_page():
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
    <header>Site</header><nav><ul><li>Home</ul></nav><div class="ad">Buy this very long advert text now, please, today.</div>
    <article><header><h1>Ti&amp;tle</h1></header><p><b>{LONG}<br>two<p>a<i>b</i>&nbsp; c &amp;lt;<ul><li>one<li>two</ul>
    <form>Sign up</form><section id="user-comments"><p>{LONG}</section></article><aside>More</aside><footer>End</footer>"""
    assert main_text(page) == f"Ti&tle {LONG} two ab c &lt; one two"


def test_page_without_semantic_elements():
    links = "".join(f"<div><a href=x>link {k}</a></div>" for k in range(9))
    page = f"<div>{links}</div><div><h2>Head</h2>{f'<p>{LONG}</p>' * 4}<p>end</p></div><div>{links}</div>"
    assert main_text(page) == " ".join(["Head", *[LONG] * 4, "end"])


def test_wrappers_named_like_what_they_hold_besides():
    article = f"<h1>Head</h1>{f'<p>{LONG}</p>' * 4}"
    side = "<div class='sidebar'><p>Other stories of the week</p></div><form><p>Sign up here</p></form>"
    for start, end in (("<div class='content with-sidebar'>", "</div>"), ("<div id='content-sidebar-wrap'><div>", "</div></div>"), ("<form>", "</form>"),
                       ("<div class='has-comments'><article>", "</article></div>")):
        assert main_text(f"<body><nav>Home</nav>{start}{article}{side}{end}<footer>End</footer>") == " ".join(["Head", *[LONG] * 4])


def test_short_parts_beside_a_long_one():
    long = f"<p>{LONG}</p>" * 30
    assert main_text(f"<article><h1>Head</h1><p>Lead</p><div class='body'>{long}</div></article>") == " ".join(["Head", "Lead", *[LONG] * 30])
    sections = f"<div><h2>One</h2><section><p>{LONG}</p></section><section>{long}</section></div>"
    assert main_text(f"<body><div>Home</div>{sections}") == " ".join(["One", *[LONG] * 31])


def test_names_count_whole_and_footers_do_not_win():
    assert main_text(f"<article><h1>Head</h1><p class='social-history'>{LONG}</p><p>{LONG}</p></article>") == f"Head {LONG} {LONG}"
    notice = "Copyright 2024 by the owners of this site and of all that it shows. No part may be copied, sold, or shown again, ever."
    assert main_text(f"<div><h1>Head</h1><p>{LONG}</p></div><div>{notice}</div>") == f"Head {LONG}"


def test_teasers_of_other_stories():
    teasers = "".join(f"<article><h3>Story {k}</h3><p>It begins so.</p></article>" for k in range(3))
    assert main_text(f"<main><article><h1>Head</h1>{f'<p>{LONG}</p>' * 4}</article>{teasers}</main>") == " ".join(["Head", *[LONG] * 4])


def test_deeply_nested_pages_take_time_and_memory_in_proportion():
    depth, start = 100_000, time.process_time()
    assert main_text("<div>x" * depth) == " ".join("x" * depth)
    assert main_text("<ul><li><b>y</i></p>" * depth) == " ".join("y" * depth)
    assert time.process_time() - start < 60


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>x</nav>"), (4, "plain &eacute;"), (5, "<p>" * 5000 + "deep")], "page_id long, html string")
    assert [r.main_text for r in extract(pages).collect()] == ["", "", "", "plain é", "deep"]
