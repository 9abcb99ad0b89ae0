"""Main text is extracted in full without boilerplate, using host-level consensus where needed."""

import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.html_extraction import extract_main_text
from airtally.llm.markup import Page
from tests.llm.corpus import (
    keeps_clashing_columns,
    prose,
    table,
    with_conflicting_columns,
)

MENU = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "Contact")
)
OTHER_TEXT = prose("other", lines=1, sentences=1)
HTML_FRAGMENTS = "<p> </p> <div> </div> <nav> <h1> <article> <li> <td> < > x &".split()
LAYOUTS = [
    "<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article><header>"
    "<h1>{title}</h1><span>{other}</span></header>{body}<div class='ad-slot'>{other}</div>"
    "<footer>{other}</footer><section id=comments><article><p>{long}</p></article></section>"
    "</article></main><aside><p>{long}</p></aside>"
    "<form><label>{other}</label><button>Go</button></form>",
    "<div class='page has-sidebar'><div id=cookieNotice>{other}</div><ul>{menu}</ul>"
    "<div class=post><h1>{title}</h1><div class=entry-content>{body}</div></div>"
    "<div class=sidebar><p>{long}</p></div></div><p>{other}</p>",
    "<form><table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td><p>{other}</table></form>",
    "<div><p>{other}</p></div><div><h1>{title}</h1>{body}<ul>{menu}</ul></div><div>{other}</div>",
    "<div class=c1><h1>{title}</h1>{body}<p hidden class=x>{other}</p></div><div class=c2>{other}",
    "<main><h1>{title}</h1><section>{body}</section></main><div role=contentinfo>{long}</div>",
    "<div class=content-sidebar-wrap><div class='story comments-open'><div class=a>{title}</div>"
    "<div class=b><a name=top>{body}</div><div class=c><h3>2 Comments</h3><p>{long}</div></div>"
    "<div class=sidebar-content>{long}{long}</div></div>",
    "<div class=a><h1>{title}</h1>{body}</div><div class=b><ul><li>{long}<li>{other}</ul></div>",
    "<div class=content-sidebar-wrap><main><h1>{title}</h1>{body}</main><div class=sidebar>{other}"
    "</div></div><section class=comments><p>{long}<p>{long}</section>",
    "<main class=story-and-comments><h1>{title}</h1>{body}<div class=comments>{long}</div></main>",
    "<main><article class='post social-media'><h1>{title}</h1>{body}</article></main><aside>{long}",
    "<article class='post comments-enabled'><h1>{title}</h1>{body}</article>",
    "<form><article><h1>{title}</h1>{body}</article></form><footer>{long}{long}</footer>",
    "<div><h1>{title}</h1>{body}</div><div class=related><article><h1>{other}</h1><p>{long}{long}",
]


def to_html_paragraphs(text):
    return "".join(f"<p>{line}</p>\n" for line in text.split("\n"))


def extract_container_text(html):
    page = Page(html)
    return page.text(page.containers()[0])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_single_page(layout):
    body = prose(1)
    long_text = prose(2, lines=1, sentences=12)
    html = layout.format(
        menu=MENU,
        title="Title",
        body=to_html_paragraphs(body),
        other=OTHER_TEXT,
        long=long_text,
    )
    assert extract_container_text(
        f"<!DOCTYPE html><html><head><title>x</title></head><body>{html}"
    ) == (f"Title\n{body}")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x41;\n\t c", "a &lt; b éA c"),
        (
            "<article><p><b>one<br><p>t<i>w</i>o <a href='>'>link</a></article>",
            "one\ntwo link",
        ),
        (
            "<script>var t='</p>';</script><style>p{}</style><p>1 < 2<!-- <p>no --></P>",
            "1 < 2",
        ),
        (
            "<div><p>a<span class=ad>x</span>b<p><a href=x>all link</a></div>",
            "ab\nall link",
        ),
        ("<nav>menu</nav><div class=ad>buy</div><footer>legal</footer>", ""),
        ("<aside><article><h1>Teaser</h1><p>more</article></aside>", ""),
        ("<main hidden><article><h1>Draft</h1><p>more</article></main>", ""),
        ("<div class=comments><article><p>First!</article></div>", ""),
        ("plain text", "plain text"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_container_text(html) == text


@pytest.mark.parametrize(
    "piece", ["<div>x", "<a b='", "<!--", "</b>x", "<p><b>x", "<script>"]
)
def test_adversarial_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    extract_container_text(piece * 50_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_container_text("".join(fragments))


def test_host_consensus_overrides_per_page_extraction(spark):
    rows, expected = [], {}
    for n in range(12):
        expected[n] = prose(n) if n > 2 else "Short." * (n > 0)
        html = (
            f"<div class='k story-{n}'>{to_html_paragraphs(expected[n])}</div>"
            f"<div class=q>{to_html_paragraphs(prose(-n - 1, lines=2))}</div>"
        )
        rows.append((n, f"https://{'WWW.' * (n % 2)}one.example:80/{n}", html))
    for n in range(20, 26):
        expected[n] = prose(n, lines=2)
        boilerplate = to_html_paragraphs(prose("terms"))
        html = f"<div class=k>{boilerplate}</div><div class=q>{to_html_paragraphs(expected[n])}"
        rows.append((n, f"http://two.example/{n}", html))
    assert all(
        extract_container_text(html) != expected[n]
        for n, _, html in rows
        if n < 3 or n >= 20
    )
    extracted = extract_main_text(table(spark, "pages", rows)).collect()
    assert {row.page_id: row.text for row in extracted} == expected
    assert all(row.by_consensus for row in extracted)


def test_consensus_covers_every_template_of_large_host(spark):
    rows, expected = [], {}
    for page_count, name in enumerate("abcdefghijklmnopqrst", start=5):
        for page_index in range(page_count):
            n = len(rows)
            expected[n] = prose(n) if page_index else "Short."
            html = f"<div class=k{name}>{to_html_paragraphs(expected[n])}</div>"
            for prefix in "xyz":
                html += f"<div class={prefix}{name}>{to_html_paragraphs(prose(f'{prefix}{n}', lines=1))}</div>"
            assert (extract_container_text(html) == expected[n]) == (page_index > 0)
            rows.append((n, f"https://large.example/{n}", html))
    extracted = extract_main_text(table(spark, "pages", rows)).collect()
    assert {row.page_id: row.text for row in extracted} == expected
    assert all(row.by_consensus for row in extracted)


def test_uses_first_host_path_and_extracts_page_versions_separately(spark):
    rows = [(n, "http://one.example/", "<div class=k><p>same</div>") for n in range(3)]
    rows += [(3, "http://two.example/", "<div class=k><p>old</div>")]
    rows += [(4, "http://two.example/", "<div class=q><p>new</div>")] * 2
    extracted = (
        extract_main_text(table(spark, "pages", rows)).orderBy("page_id").collect()
    )
    assert [row.text for row in extracted] == ["same"] * 3 + ["old", "new", "new"]
    assert all(row.by_consensus for row in extracted)


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = prose(1, lines=20_000, sentences=1)
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (None, "http://h/", None),
        (2, "::", ""),
    ]
    rows.append((3, "http://h/", f"<article>{to_html_paragraphs(long_text)}"))
    extracted = extract_main_text(
        with_conflicting_columns(table(spark, "pages", rows))
    ).collect()
    assert Counter((row.page_id, row.text) for row in extracted) == Counter(
        [(1, "a"), (1, "a"), (None, ""), (2, ""), (3, long_text)]
    )
    assert keeps_clashing_columns(extracted)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, "pages", [])).collect() == []
