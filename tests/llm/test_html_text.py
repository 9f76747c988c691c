"""Main-text extraction on small made-up pages."""

from __future__ import annotations

import time

import pytest

from martkit.llm.html_text import extract_text, main_text

PROSE = "It was the best of days for all of us, and we were on the way to the sea with the old car that she had."
MORE = "The road was long but the view of the hills was more than any of us had hoped for in the rain of that week."

PAGES = {
    "marked article": (
        f"<nav><a href=/>Home</a></nav><div class=ad>{PROSE}</div><article><h1>Trip</h1><p>A&amp;B &lt;3<br>x <b>y</b>z</article>"
        f"<footer>{PROSE}</footer>",
        "Trip A&B <3 x yz",
    ),
    "no article mark-up": (
        f"<header>Top</header><h2>Trip</h2><p>{PROSE}<p>Short.<p>{MORE}<div id='comments'><p>{PROSE}</div>"
        "<ul><li><a href=1>One</a><li><a href=2>Two</a></ul>",
        f"Trip {PROSE} Short. {MORE}",
    ),
    "link list": (f"<p>{PROSE}<p>" + "".join(f"<a href={i}>the link to it and that</a> " for i in range(9)), PROSE),
    "scripts and comments": (f"<script>if (a<b) '</p>'</script><!-- <p>no</p> --><style>p{{}}</style><p>{PROSE}", PROSE),
    "comments in the article": (f"<article><p>Text.</p><section class='reader comments'><p>{PROSE}</section></article>", "Text."),
    "form and aside": (f"<main><p>Text.<form><p>{PROSE}</form><aside>{PROSE}</aside><p>End.</main>", "Text. End."),
    "layout named on the body": (f"<body class='no-sidebar comments'><p>{PROSE}</body>", PROSE),
    "layout named around the page": (f"<div class='has-sidebar'><p>{PROSE}<div class=sidebar>{MORE}</div></div>", PROSE),
    "article in an element named like boilerplate": (
        f"<div>Site</div><div id=widget><div class=sidebar>{MORE}</div><article><p>{PROSE}</article></div>",
        PROSE,
    ),
    "form around the page": (
        f"<form id=form1><nav>Menu</nav><p>{PROSE}<p>{MORE}<div class=newsletter><form>Your address</form></div></form>",
        f"{PROSE} {MORE}",
    ),
    "all text in elements named like boilerplate": (
        f"<main><div class=x-widget><p>{PROSE}</div><div class=x-widget><p>{MORE}</div></main>",
        f"{PROSE} {MORE}",
    ),
    "article in an element named for its comments": (f"<div class=comments><article><p>{PROSE}</article></div>", PROSE),
    "related articles": (
        f"<article><p>{PROSE}</article><div class=related><article>{MORE}</article><article>{MORE}</article></div>",
        PROSE,
    ),
    "link list in the article": (
        f"<article><h1>Trip</h1><p>{PROSE}<p><a href=1>Photo</a><p>Rome - Oslo<p>{MORE}<div>" + "<a href=2>More to read about that</a> " * 9 + "</div></article>",
        f"Trip {PROSE} Photo Rome - Oslo {MORE}",
    ),
    "table in the article": (f"<article><p>{PROSE}<pre>{'x = 1; ' * 20}</pre><p>{MORE}</article>", f"{PROSE} {('x = 1; ' * 20).strip()} {MORE}"),
    "article of short and linked blocks": ("<article><p>One.<p>" + "<a href=2>More to read</a> " * 9 + "</article>", "One."),
    "unclosed quote": (f"<p>{PROSE}<p class='a>b</p><p>{MORE}", f"{PROSE} b {MORE}"),
    "closed quote around a bracket": (f"<p title='a > b' class=x\"y>{PROSE}", PROSE),
    "cut off": ("<article><p>Text that en", "Text that en"),
    "unclosed script": ("<p>Text.<script>var a", "Text."),
    "plain text": ("just words", "just words"),
    "only white space": (" \n\t ", ""),
    "empty": ("", ""),
}

#: Invented sentences in further languages, the last ones without known stop words.
LANGUAGES = {
    "Italian": "La strada era lunga, ma la vista delle colline era più bella di quanto si potesse sperare in una settimana di pioggia.",
    "Polish": "Droga była długa, ale widok na wzgórza był piękniejszy, niż ktokolwiek z nas się spodziewał w tym tygodniu.",
    "Russian": "Дорога была длинной, но вид на холмы был красивее, чем мы могли надеяться в эту неделю, и мы не жалели о том.",
    "Chinese": "这条路很长，但是山上的风景比我们所希望的还要美丽。" * 4,
    "Swahili": "Barabara ilikuwa ndefu lakini mandhari ya milima ilikuwa nzuri kuliko tulivyotarajia wiki hiyo yenye mvua nyingi.",
}


@pytest.mark.parametrize("language", LANGUAGES)
def test_page_without_marked_article_in_another_language(language):
    text = LANGUAGES[language]
    links = "".join(f"<a href={i}>{text}</a> " for i in range(3))
    assert main_text(f"<h1>A</h1><p>{text}</p><p>B</p><p>{text}</p><div>{links}</div>") == f"A {text} B {text}"


@pytest.mark.parametrize("language", ["Chinese", "Swahili"])
def test_english_notice_on_a_page_in_another_language(language):
    text = LANGUAGES[language]
    assert main_text(f"<p>{text}</p><p>{text}</p><p>{PROSE}</p>") == f"{text} {text} {PROSE}"


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_long_and_null_pages_in_a_table(spark):
    long_page = "<article>" + f"<p>{PROSE}</p>" * 5000 + "</article>"
    rows = spark.createDataFrame([(1, long_page), (2, None), (2, None)], "page_id long, html string")
    texts = {r.page_id: r.text for r in rows.select("page_id", extract_text(rows.html).alias("text")).collect()}
    assert texts == {1: " ".join([PROSE] * 5000), 2: ""}
    assert rows.limit(0).select(extract_text(rows.html)).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<p class='", "</section>", "<script ", "<!-", "<b", "<div></section>", "&#", "<a x=\" "])
def test_broken_markup_takes_linear_time(piece):
    main_text(piece)
    start = time.process_time()
    main_text(f"<p>{PROSE}</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5
