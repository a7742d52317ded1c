"""Test main text extraction on synthetic pages with known article content."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import generate_text, normalize_rows, with_conflicting_columns
from watchfloor.llm.html_lines import FURNITURE, extract_text_lines
from watchfloor.llm.page_differencing import (
    _parse_pages,
    longest_common_subsequence,
    extract_main_text,
)
from watchfloor.llm.tables import read_corpus


def make_plain_page(section, *paragraphs):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    blocks = [
        f"Welcome to {section}",
        "Home | About",
        *paragraphs,
        f"All about {section}",
        "Small print",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return extract_main_text(pages_df).collect()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(1, 5), max_size=14)
)
def test_lcs_is_valid_and_has_maximum_length(left, right):
    row = [0] * (len(right) + 1)
    for left_line in left:
        prev_row, row = row, [0]
        for i, right_line in enumerate(right):
            row.append(
                max(prev_row[i] + (left_line == right_line), prev_row[i + 1], row[i])
            )

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)

    assert len(positions) == row[-1] and positions == sorted(set(positions))
    assert all(left[pos] in right_iter for pos in positions)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a<b>b</b> &amp;lt; &#233;\n\t c<br>d<P>e", ["ab &lt; é c d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<nav><ul><li>a<li>b</nav><form>c</form><aside>d</aside><p>e</p><footer>f",
            ["e"],
        ),
        (
            '<div class="x cookieNotice">a</div><p id=ad>b<p hidden>c<div class="has-sidebar">d</div>',
            ["d"],
        ),
        (
            "<header><h1>a</h1></header><article><header><h1>b</h1><p>c</p></header>d</article>",
            ["b", "d"],
        ),
        (
            '<div><a href="/">a</a> | <a href=/b/>b</a></div><p>see <a href="/">c</a></p>',
            ["see c"],
        ),
        ('<form><p>a</p><div role="main">b</div></form>', ["b"]),
        (
            "Skip<form><p>a</p><article><p>The story</article><aside><article>b</aside></form>",
            ["Skip", "The story"],
        ),
        (
            '<div class="sidebar-right"><article><h1>a</h1><p>b<div class=sidebar>c</div></article>d</div>',
            ["a", "b"],
        ),
        (
            '<article>a</article><div class="sidebar"><article>A long teaser</article></div>',
            ["a"],
        ),
        (
            '<p>Plain and long</p><div class="sidebar"><article>Teaser</article></div>',
            ["Plain and long"],
        ),
        (
            '<p>a</p><div id="comments"><article>A long remark</article></div><p itemprop="comment">b',
            ["a"],
        ),
        (
            '<article class="post comments-open"><h2 id="related-work">a</h2><h2 class=related>b</article>',
            ["a"],
        ),
        (
            '<pre>x = 1 <span class="comment"># one</span><button>Copy</button></pre>',
            ["x = 1 # one"],
        ),
        ("</div></p>a<script>never closed", ["a"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};",
            ["A\N{REPLACEMENT CHARACTER}"],
            id="huge references",
        ),
        pytest.param(
            "<div>" * 50_000 + "a" + "</i>" * 50_000 + "<a " * 50_000,
            ["a"],
            id="deep and broken",
        ),
    ],
)
def test_extracts_lines_not_marked_as_boilerplate(html, lines):
    assert [
        line
        for line, zone in zip(*extract_text_lines(html), strict=True)
        if zone != FURNITURE
    ] == lines


def test_diff_against_nearest_url_removes_unmarked_boilerplate(spark, many_partitions):
    sections = ["news", "shop", "sport"]
    paragraphs = {
        n: (generate_text(n, 9), generate_text(n + 200, 8)) for n in range(1, 151)
    }
    rows = [
        (
            n,
            f"http://{host}.example/{sections[n % 3]}/{n}",
            make_plain_page(host + sections[n % 3], *paragraphs[n]),
        )
        for n in paragraphs
        for host in ["small" if n > 140 else "large"]
    ]

    actual = run_extraction(spark, rows)

    assert {row.page_id: row.text for row in actual} == {
        n: " ".join(texts) for n, texts in paragraphs.items()
    }
    assert {(row.n_lines, row.n_shared_lines) for row in actual} == {(6, 4)}


def test_keeps_paragraph_shared_by_two_articles(spark):
    page = "<div>Menu</div><article><p>Both say this.</p><p>{}</p><div>Print this</div></article><div>Rain at {}</div>"
    rows = [
        (n, f"http://a.example/{n}", page.format(generate_text(n, 5), n))
        for n in (1, 2)
    ]

    assert {row.text for row in run_extraction(spark, rows)} == {
        f"Both say this. {generate_text(n, 5)}" for n in (1, 2)
    }


def test_boilerplate_lines_are_pruned_before_join(spark):
    page = "<nav>{0}</nav><div>{0}</div><article><p>The story</p></article><footer>{0}</footer>"
    rows = [(1, page.format("Menu")), (2, page.format(generate_text(1, 500)))]

    short_page, long_page = _parse_pages(
        spark.createDataFrame(rows, "page_id long, html string")
    ).collect()

    assert short_page.lines == long_page.lines
    assert short_page.hashes != long_page.hashes


def test_falls_back_to_text_outside_article_when_diff_removes_entire_article(spark):
    page = "<nav>Menu</nav><article>Teaser</article><div>{}</div>"
    rows = [
        (n, f"http://a.example/{n}", page.format(generate_text(n, 20))) for n in (1, 2)
    ]
    rows += [rows[0], (3, None, "<nav>Menu</nav>"), (None, None, None)]

    actual = [
        (row.page_id, row.text, row.n_lines, row.n_shared_lines)
        for row in run_extraction(spark, rows)
    ]

    expected = [(n, generate_text(n, 20), 3, 2) for n in (1, 1, 2)] + [
        (3, "", 1, 0),
        (None, "", 0, 0),
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


def test_handles_duplicate_pages_and_edge_cases(spark):
    text = generate_text(1, 20)
    many_paragraphs = [generate_text(seed, 10) for seed in range(10, 5010)]
    cases = [
        (1, "http://a.example/1", make_plain_page("a", text), text),
        (1, "http://a.example/1", make_plain_page("a", text), text),
        (2, "http://A.example/1?again", make_plain_page("a", text), text),
        (
            None,
            "http://a.example/2",
            make_plain_page("a", *many_paragraphs),
            " ".join(many_paragraphs),
        ),
        (3, "http://a.example/3", None, ""),
        (4, "http://a.example/4", "", ""),
        (5, None, "<nav>Menu</nav><p>Alone</p>", "Alone"),
        (6, "no host", "<nav>Menu</nav><p>Alone</p><p>too</p>", "Alone too"),
        (7, "http://b.example/1", f"<p>{text}</p><div class=ad>Buy</div>", text),
        (8, "http://b.example/2", f"<p>{text}</p><div class=ad>Sell</div>", text),
    ]

    actual = run_extraction(spark, [case[:3] for case in cases])

    assert normalize_rows([row[:3] for row in actual]) == normalize_rows(
        [(*case[:2], case[3]) for case in cases]
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = read_corpus(spark, sample_dir, "pages")
    articles = {
        row.page_id: re.search("(?s)<article>(.*)</article>", row.html)[1]
        for row in pages_df.collect()
    }

    actual = dict(extract_main_text(pages_df).select("page_id", "text").collect())

    assert actual == {
        n: " ".join(unescape(re.sub("<[^>]*>", " ", html)).split())
        for n, html in articles.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []
