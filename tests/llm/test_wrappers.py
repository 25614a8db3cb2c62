"""Tests for main-text extraction. All pages, hosts and comments are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartcoder.llm.page_trees import parse_page
from chartcoder.llm.queries import page_texts, read_table
from chartcoder.llm.wrappers import (
    extract_cohort,
    extract_main_text,
    induce_wrapper,
    simple_tree_matching,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import random_words

SEMANTIC_LAYOUT = """<!DOCTYPE html><title>{title}</title><script>var s = "</p><p>no";</script>
<header><h1>The Site</h1></header><nav><a href="/">{teaser}</a></nav><div class="cookie-notice">We use cookies.</div>
<div class="page with-sidebar"><main><article><header><h1>{title}</h1><p>by {teaser}</p></header>{body}
<div class="adSlot">{teaser}</div><form><p>Write to us</p></form><section id="comments"><p>{comment}</p></section>
</article></main><aside><p>{comment}</p></aside></div><footer>&copy; The Site</footer>"""

DIV_LAYOUT = """<div class="k"><div><a href="/">Home</a> <a href="/n">{teaser}</a></div><div>{legal}</div>
<div class="x"><h1>{title}</h1><div class="y"><div class="t">Print this page</div>{body}<p>Thanks for reading.</p>
<ul><li><a href="/1">{teaser}</a><li><a href="/2">{teaser}</a></ul></div><div class="z"><p>{teaser}</p></div></div>
<div>{teaser}</div></div>"""

TABLE_LAYOUT = "<table><tr><td>{legal}<tr><td><a href=/>{teaser}</a><td><h1>{title}</h1>{body}<td>{teaser}</table>"


def make_site(layout, n_pages, seed=1):
    rng = random.Random(seed)

    def make_line(n_words):
        return " ".join(random_words(rng, n_words))

    legal, pages, articles = make_line(300), [], []
    for _ in range(n_pages):
        title, paragraphs = make_line(4), [
            make_line(40) for _ in range(rng.randint(1, 5))
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        pages.append(
            layout.format(
                title=title,
                body=body,
                teaser=make_line(6),
                comment=make_line(400),
                legal=legal,
            )
        )
        articles.append("\n".join([title, *paragraphs]))
    return pages, articles


@pytest.mark.parametrize(
    "layout",
    [SEMANTIC_LAYOUT, DIV_LAYOUT, TABLE_LAYOUT],
    ids=["marked", "unmarked", "table"],
)
def test_removes_boilerplate_longer_than_article(layout):
    pages, articles = make_site(layout, 12)
    assert extract_cohort(pages + pages[:1] * 30) == articles + articles[:1] * 30


def test_handles_multiple_layouts_per_host():
    (semantic_pages, semantic_texts), (div_pages, div_texts) = make_site(
        SEMANTIC_LAYOUT, 10
    ), make_site(DIV_LAYOUT, 10, seed=2)
    assert extract_cohort(semantic_pages + div_pages) == semantic_texts + div_texts


def test_preserves_article_shared_by_near_duplicate_pages():
    pages = [
        f"<div>offer {n}</div><article><h1>One title</h1><p>The same long story.</p></article>"
        for n in range(9)
    ]
    assert set(extract_cohort(pages)) == {"One title\nThe same long story."}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp; b&#33; &eacute;&#x1F642; &lt;p&gt; &am</p>", "a & b! é🙂 <p> &am"),
        (
            "<p> one\n\ttwo <b>th</b><a href=x>ree</a> <p>four<br>five</i></div>",
            "one two three\nfour\nfive",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><p>d<p>a<h2>e</h2>f</article>",
            "a\nb\nc\nd\na\ne\nf",
        ),
        (
            "<p>shown<span hidden>no</span><!-- no --><style>p{}</style><p style='display: none'>no",
            "shown",
        ),
        ("no markup 1 < 2", "no markup 1 < 2"),
        ("<nav>only a menu</nav>", ""),
        (
            "<nav><a href=/>menu</a><article><h1>a</h1><p>b</p></article><a href='cut off",
            "a\nb",
        ),
        pytest.param(
            "<svg/><p>&#" + "9" * 5000 + ";" + "<!--" * 100_000, "\ufffd", id="hostile"
        ),
        pytest.param("<div>" * 5000 + "deep<script>no</script>", "deep", id="deep"),
        pytest.param("<h2>a</h2><p>b</p>" * 5000, "\n".join("ab" * 5000), id="wide"),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_cohort([page]) == [text]


def test_tree_matching_preserves_order_and_ancestry():
    wrapper = induce_wrapper(
        [parse_page("<h1>a</h1><div><p>b</p><h2>c</h2></div><pre>d</pre>")]
    )
    pairs = simple_tree_matching(
        wrapper, parse_page("<pre>d</pre><div><h1>a</h1><p>b</p></div>")
    )
    assert [node.tag for _, node in pairs] == ["body", "div", "p", "#text"]


@pytest.mark.parametrize(
    "n_sections",
    [[30 * n for n in range(1, 11)], [1500, 700, 2000]],
    ids=["long", "huge"],
)
def test_removes_trailing_boilerplate_regardless_of_article_length(n_sections):
    rng, pages, articles = random.Random(5), [], []
    for page_index, section_count in enumerate(n_sections):
        tags = ["pre"] * (page_index % 2) + ["h2", "p"] * section_count
        lines = [" ".join(random_words(rng, 8)) for _ in tags]
        body = "".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines))
        pages.append(f"<div>{body}<div>Thanks for reading.</div></div>")
        articles.append(lines)
    assert [text.split("\n") for text in extract_cohort(pages)] == articles


def test_finds_maximum_matching_for_wide_trees():
    def max_matching_size(left, right):
        if left.label != right.label:
            return 0
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row, row = row, [0]
            for j, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + max_matching_size(left_child, right_child),
                    )
                )
        return 1 + row[-1]

    def make_html(width):
        tags = rng.choices(["div", "section", "ul", "pre"], k=width)
        return (
            "".join(
                f"<{tag}>{make_html(rng.randrange(min(width, 4)))}</{tag}>"
                for tag in tags
            )
            or "a"
        )

    rng = random.Random(6)
    for _ in range(10):
        left, right = (parse_page(make_html(rng.randrange(60, 150))) for _ in range(2))
        pairs = simple_tree_matching(left, right)
        assert len(pairs) == max_matching_size(left, right) and all(
            a.label == b.label for a, b in pairs
        )
        for tree, matched_nodes in zip((left, right), zip(*pairs)):
            assert (
                tuple(node for node in tree.walk() if node in matched_nodes)
                == matched_nodes
            )


HTML_FUZZ_FRAGMENTS = "<p>|</p>|<div>|</div>|<article>|<main>|<h1>|<li>|<td>|<a href=x>|<b>|<![x|<!--|<|&#|&#xD800;|a|bb| ".split(
    "|"
)


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FUZZ_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_malformed_html_yields_normalized_lines(pages):
    for text in extract_cohort(pages):
        assert text.encode() == b"" or all(
            line == " ".join(line.split()) != "" for line in text.split("\n")
        )


def test_splits_hosts_into_cohorts_and_preserves_edge_case_rows(spark, nothing_fits):
    pages, articles = make_site(DIV_LAYOUT, 150)
    rows = [
        (i, f"https://Big.example:80/{i}", page, text)
        for i, (page, text) in enumerate(zip(pages, articles))
    ]
    rows += [
        rows[0],
        (200, None, "<p>alone", "alone"),
        (None, "not a url", None, ""),
        (201, "", "", ""),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    pages_df = pages_df.withColumn("host", F.lit(1))
    assert_rows_equal(
        extract_main_text(pages_df, cohort_pages=40),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        fragments = re.split(
            r"<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = read_table(spark, sample_dir, "pages").collect()
    assert_rows_equal(
        page_texts(spark, sample_dir),
        [(*page[:2], text := extract_article(page.html), len(text)) for page in pages],
    )
