"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm import queries
from loadcast.llm.html_extraction import extract_main_text, fit_block_classifier
from loadcast.llm.min_cut import minimum_cut
from tests.llm.made_up import make_text, assert_rows_equal, table

ONE, TWO, THREE, ASIDE = (f"{make_text(seed, 45)}." for seed in range(4))
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
BODY_HTML = f"<p>{ONE}<p>Yes.</p><p><a href=/>A source</a></p><h2>More</h2><p>{TWO}</p><ul><li>eggs<li>milk</ul><p>{THREE}"
EXPECTED_TEXT = "\n\n".join(
    ["Title", ONE, "Yes.", "A source", "More", TWO, "eggs", "milk", THREE]
)

PAGE_CASES = {
    f"""<html><head><title>Site</title><style>p {{}}</style><script>x = "</p>";</script></head><body class=sidebar>
    <header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div id=cookieNotice>{ASIDE}</div><main><article><header><h1>Title
    </h1></header>{BODY_HTML}<div class=ad>{ASIDE}</div><p hidden>{ASIDE}</p><form>{ASIDE}</form>{NAV_LINKS_HTML}</article><section
    class=comments><article><p>{ASIDE * 9}</article></section></main><aside>{ASIDE}</aside><footer>{ASIDE}""": EXPECTED_TEXT,
    f"""<body><div class=a1>{NAV_LINKS_HTML}</div><div class=a2>{ASIDE}</div><div class=a3><div class=a4><h1>Title</h1>{BODY_HTML}
    </div><div class=a5><div><b>Kim</b><p>{ASIDE}</div><div><b>Sam</b><p>{ASIDE}</div></div></div>
    <div>© Site</div>""": EXPECTED_TEXT,
    f"""<form><div class="page has-sidebar">{NAV_LINKS_HTML}<h1>Title</h1>
    <div class=entry-content>{BODY_HTML}</div></div></form>""": EXPECTED_TEXT,
    f"""<div class=sidebar-left><article class="post comments-open"><h1>Title</h1>{BODY_HTML}</article></div>
    <div><p>{ASIDE * 9}</div>""": EXPECTED_TEXT,
    f"""<body><table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1>{BODY_HTML}<td>{ASIDE}<tr><td>© Site</table>""": EXPECTED_TEXT,
    f"""<body><div role=dialog>{ASIDE}</div><main><h1>Title</h1>{BODY_HTML}<div>{NAV_LINKS_HTML}</div></main><p>{ASIDE}""": EXPECTED_TEXT,
    "<article><p>a &amp;lt; b&#233;\n\t c<b>d</b><br>e<br> <br>f<!-- g --></article>": "a &lt; bé cd e\n\nf",
    f"<article><![odd[ x ]]>{ONE}&#{'9' * 5000};": f"{ONE}\ufffd",
    "<div>" * 20_000 + ONE + "</span>" * 20_000: ONE,
    "<article>" + f"<p>{ONE}</p>" * 5_000: "\n\n".join([ONE] * 5_000),
    ONE: ONE,
    f"<nav>{NAV_LINKS_HTML}</nav>": "",
    "": "",
    None: "",
}


def make_pages_df(spark, rows):
    return table(
        spark, rows, {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
    )


def test_extracts_main_text_from_semantic_plain_and_malformed_html(spark):
    rows = [(i or None, page, "old") for i, page in enumerate(PAGE_CASES)] * 2
    actual = (
        extract_main_text(make_pages_df(spark, rows))
        .select("page_id", "text", "row")
        .collect()
    )
    assert_rows_equal(
        actual, [(page_id, PAGE_CASES[page], "extra") for page_id, page, _ in rows]
    )


def test_link_only_block_is_kept_only_with_smoothing(spark):
    pages_df = make_pages_df(spark, [(1, f"<article><h1>Title</h1>{BODY_HTML}", None)])
    classifier = fit_block_classifier(pages_df)
    unsmoothed, smoothed = (
        extract_main_text(pages_df, "html", classifier, smoothness).first().text
        for smoothness in (0, 1)
    )
    assert smoothed == EXPECTED_TEXT and unsmoothed == EXPECTED_TEXT.replace(
        "A source\n\n", ""
    )


def test_extracts_article_text_from_sample_data(spark, sample_dir):
    expected = []
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_minimum_cut_finds_lowest_cost_labelling(node_scores, edges):
    def compute_cost(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            score for score, label in zip(node_scores, labels) if label
        ), sum(labels)

    assert compute_cost(minimum_cut(node_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )
