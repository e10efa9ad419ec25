"""Tests for main-text extraction from synthetic HTML pages."""

from __future__ import annotations

import html
import re
import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quadrangle.llm import queries
from quadrangle.llm.html_extraction import extract_main_text
from quadrangle.llm.html_page import Page, path_key
from tests.llm.corpora import by_id, with_clashing_columns, table

PAGES_SCHEMA = "page_id long, url string, html string"
PROSE = "This paragraph is long enough to be the heart of an article."
LINKS = "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(4))
BOILERPLATE = f"""
    <nav><ul>{LINKS}</ul></nav><aside><p>{PROSE}</aside><div class="cookie-notice">{PROSE}</div>
    <div id="ad_12">Buy</div><form><p>{PROSE}<input value=">"><button>Go</button></form>
    <section class="userComments"><article><p>{PROSE * 3}</article></section><ul>{LINKS}</ul>
    <script>x = "</p><p>no"</script><style>p {{}}</style><!-- <p>no --><p hidden>no</p>
    <div style="display: none">no</div><footer>&copy; us</footer>"""


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            f"<body>{BOILERPLATE}<article><h1>Title</h1>{BOILERPLATE}<p>{PROSE}</article>{BOILERPLATE}",
            ["Title", PROSE],
        ),
        (
            "<header><h1>Site</h1></header><main><article><header><h1>Title</h1>by us</header>"
            f'<div class="entry-content"><p>{PROSE}</div></article></main>',
            ["Title", PROSE],
        ),
        (
            f'<div id="header"><h1>Site</h1></div><div class="x has-sidebar"><h2>Title</h2>'
            f"<div><p>{PROSE}<p>{PROSE}</div></div><div>small print</div>",
            ["Title", PROSE, PROSE],
        ),
        (
            f"<form><table><tr><td><a href=x>Home</a><td><h1>Title</h1>{PROSE}</table></form>",
            ["Title", PROSE],
        ),
        (
            "<article><p><b>a &amp;lt;<br>b\n c<p>w<i>or</i>d &#233;&nbsp; 1 < 2<ul><li>x<li>y</ul>"
            "<p><a href='a>b'>only a link</a><section><p>more</section>tail</ARTICLE>after",
            ["a &lt; b c", "word é 1 < 2", "x", "y", "only a link", "more", "tail"],
        ),
        (
            '<div class="page sidebar-left"><div class="x"><header><h1>Title</h1></header><p>Lead'
            f'<div class="y"><p>{PROSE * 3}</div></div><div class="sidebar">{PROSE}</div></div>',
            ["Title", "Lead", PROSE * 3],
        ),
        ("just text", ["just text"]),
        (f"<title>Title</title>{BOILERPLATE}", []),
    ],
    ids=[
        "furniture",
        "headers",
        "nameless",
        "tables",
        "blocks",
        "wrapper",
        "plain",
        "none",
    ],
)
def test_extracts_main_text_without_host_templates(source, blocks):
    assert Page(source).extract([])[0] == "\n\n".join(blocks)


@given(
    st.lists(st.sampled_from([*"<>/!-='& xpa", *"td li div h1 h2 form script".split()]))
)
def test_malformed_html_yields_normalized_whitespace(fragments):
    text, _ = Page("".join(fragments)).extract(["div"])
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize("unit", ["<div>", "<b></i>", '<a x="', "<!--", "<p>x"])
def test_parses_large_and_deeply_nested_pages_in_linear_time(unit):
    assert Page(f"<p>{PROSE}</p>{unit * 60_000}").extract([])[0].startswith(PROSE)


@pytest.mark.parametrize(
    ("digits", "character"),
    [("9" * 5_000, "\ufffd"), ("0" * 5_000 + "233", "é"), ("0" * 5_000, "\ufffd")],
    ids=["beyond unicode", "padded", "zero"],
)
def test_decodes_numeric_character_references_of_any_length(digits, character):
    assert Page(f"<p>a &#{digits}; b").extract([])[0] == f"a {character} b"


def test_keeps_code_comments_and_drops_user_comments():
    code_block = (
        '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>'
    )
    page = (
        f'<article><p>{PROSE}{code_block}<span class="comment">Me too!</span></article>'
    )
    assert Page(page).extract([])[0] == f"{PROSE}\n\nx = 1 # one"


def test_large_attributes_do_not_leak_memory():
    tracemalloc.start()
    for page_id in range(50):
        page = f'<div style="background: url({page_id}{"x" * 100_000})">{PROSE}'
        assert Page(page).extract([])[0] == PROSE
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 1_000_000


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_host_template_overrides_per_page_heuristic(spark, configure, broadcast_limit):
    def make_page(page_id: int, n_comments: int) -> str:
        return f'<div class="t-{page_id}"><p>{PROSE}</div><div class="u"><p>{"Me too! " * n_comments}'

    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [(n, f"https://a.example/{n}", make_page(n, 1)) for n in range(3)]
    rows += [
        (3, "http://WWW.A.example:80?x", make_page(3, 20)),
        (4, "https://b.example", make_page(4, 20)),
    ]
    rows += [
        (5, "https://a.example", "<main>Other"),
        (6, None, make_page(6, 1)),
        (7, "::", None),
    ]
    pages_df = with_clashing_columns(
        table(spark, PAGES_SCHEMA, [*rows, (None, "https://a.example", "")])
    )
    assert by_id(extract_main_text(pages_df), "text", "path", key="page_id") == {
        **dict.fromkeys([0, 1, 2, 3, 6], (PROSE, "div.t")),
        4: (("Me too! " * 20).strip(), "div.u"),
        5: ("Other", "main"),
        **dict.fromkeys([7, None], ("", None)),
    }


def test_supports_multiple_templates_per_host(spark):
    def make_page(template: str, n_comments: int) -> str:
        return (
            f'<div class="{template}"><p>{PROSE}</div><div><p>{"Me too! " * n_comments}'
        )

    # Each template gets eight votes, while their shared comment block gets seven.
    sources = [
        make_page(template, n_comments)
        for template in "abcdefg"
        for n_comments in [1] * 8 + [20]
    ]
    rows = [(n, f"https://a.example/{n}", source) for n, source in enumerate(sources)]
    actual = by_id(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)),
        "text",
        "path",
        key="page_id",
    )
    assert actual == {n: (PROSE, f"div.{'abcdefg'[n // 9]}") for n in range(len(rows))}


@given(
    st.lists(
        st.sampled_from("<div> </div> <td> <main> <nav> </nav> <a> </a> <p> x".split())
    )
)
def test_path_keys_match_resolvable_paths(fragments):
    page = Page("".join(fragments))
    for path in [
        "",
        "div",
        "td",
        "main",
        "div/div",
        "div/td",
        "main/div",
        "div/div/div",
    ]:
        assert (path_key(path) in page.path_keys()) == bool(page._at(path))


def test_preserves_duplicate_pages_and_handles_empty_input(spark):
    for n_copies in (2, 0):
        pages_df = table(
            spark, PAGES_SCHEMA, [(1, "https://a.example", "<p>x")] * n_copies
        )
        assert [row.text for row in extract_main_text(pages_df).collect()] == [
            "x"
        ] * n_copies


def test_html_query_matches_reference_on_sample(spark, sample_dir, sample_table):
    def extract_article(source: str) -> str:
        inner_html = re.sub(
            "<br?>", "", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(b).split())
            for b in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    result_df = queries.html_main_text(spark, sample_dir)
    assert by_id(result_df, "url", "text", "n_chars", key="page_id") == {
        row["page_id"]: (row["url"], text := extract_article(row["html"]), len(text))
        for row in sample_table("pages")
    }
