"""Test HTML parsing, tree decoding against brute force, and text extraction on unseen pages."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from crowdtone.llm import queries
from crowdtone.llm.pages.boosting import Boosting
from crowdtone.llm.pages.dom import parse
from crowdtone.llm.pages.forest import Forest
from crowdtone.llm.pages.layouts import generate_annotated_layouts
from crowdtone.llm.pages.main_text import extract_main_text, fit_extractor
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import generate_text

ONE, TWO, ASIDE, COMMENT = (
    " ".join(generate_text(seed, 45).split()) for seed in range(4)
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
ARTICLE_HTML = f"<h1>A headline</h1><p>{ONE}<h2>More</h2><ul><li>An item<li>Another</ul><p>{TWO}</p>"
LAYOUTS = [
    f"<header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article><p>{COMMENT * 9}</article></section></main>'
    f"<aside><p>{ASIDE}</aside><footer>All rights reserved</footer>",
    f'<div class="cookieBanner">We use cookies on this site.</div><ul id="menu">{NAV_LINKS_HTML}</ul>'
    f'<div class="wrap has-sidebar"><div class="post-body">{ARTICLE_HTML}<div class="ad-slot">Buy this now'
    f'</div></div><div class="sidebar"><p>{ASIDE}</div></div><div class="comment">{COMMENT}</div>',
    f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div><h3>See also</h3><ul>{NAV_LINKS_HTML}</ul>"
    "</div></div><div>© Some company</div>",
    f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>© Some company</table>",
    f'<form id="page"><nav>{NAV_LINKS_HTML}</nav><div id="content">{ARTICLE_HTML}</div></form>',
    f"<article>{ARTICLE_HTML}<form><label>Your address</label><input><button>Send</button></form>"
    f'<div role="dialog">{ASIDE}</div></article>',
    ARTICLE_HTML,
]


def blocks(page):
    return [node.text for node in parse(page) if node.text]


def extract_page_texts(spark, pages, model=None):
    pages_df = spark.createDataFrame(
        enumerate(pages), "place int, html string"
    ).coalesce(2)
    result_df = extract_main_text(pages_df.withColumn("text", lit(0)), model)
    return [text for _, text in collect_sorted_tuples(result_df, "place", "text")]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp; b&#33; &lt;i&gt;\n &eacute;&#x1F996;", ["a & b! <i> é🦖"]),
        ("<p>in<b>line</b><br>break<p>next", ["inline break", "next"]),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ('a<span hidden>x</span>b<div style="display: none"><p>y</div>c', ["ab", "c"]),
        ("<b>bold<p>still</b> here</p>", ["bold", "still here"]),
        ("</p></div>1 < 2<![what]> <a href='x", ["1 < 2"]),
        (f"<p>&#{'9' * 5_000}; AT&T", ["� AT&T"]),
    ],
    ids=range(8),
)
def test_parses_text_blocks(page, expected):
    assert blocks(page) == expected


def test_decoding_finds_optimal_consistent_labeling():
    forest = Forest(["<div>a<p>b</p><p>c</p></div><ul><li>d<li></ul>"])
    parents = [node.parent for node in forest.nodes]

    def is_consistent(labeling):
        parents_of_selected = {
            parent for parent, selected in zip(parents, labeling) if selected
        }
        elements = np.flatnonzero(~forest.is_text)
        return all(labeling[node] == (node in parents_of_selected) for node in elements)

    labelings = np.array(
        list(filter(is_consistent, product([0, 1], repeat=len(parents))))
    )
    for log_odds in np.random.default_rng(0).normal(size=(200, len(parents))):
        assert (
            forest.decode(log_odds) == labelings[(labelings @ log_odds).argmax()]
        ).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((3, 3_000), np.float32)
    labels = (features[0] > 0.5) ^ (features[1] > 0.25)
    model = Boosting(trees=10, depth=3, feature_share=1).fit(
        features[:, :2_000], labels[:2_000]
    )
    assert ((model.log_odds(features[:, 2_000:]) > 0) == labels[2_000:]).mean() > 0.95


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, data_dir)) == sorted(
        expected
    )


def test_extracts_main_text_from_handwritten_layouts(spark):
    article_text = f"A headline {ONE} More An item Another {TWO}"
    assert extract_page_texts(spark, LAYOUTS) == [article_text] * len(LAYOUTS)


def test_extracts_main_text_from_held_out_layouts(spark):
    pages, texts = zip(*generate_annotated_layouts(200, seed=1))
    pairs = [
        (set(a.split()), set(b.split()))
        for a, b in zip(extract_page_texts(spark, pages), texts)
    ]
    jaccard_scores = [len(a & b) / len(a | b) if a | b else 1 for a, b in pairs]
    assert np.mean(jaccard_scores) > 0.95


def test_handles_edge_cases_duplicates_deep_nesting_and_long_pages(spark):
    cases = {
        None: "",
        "": "",
        "<html><head><title>Only a title</title></head></html>": "",
        f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><footer>© Some company</footer>": "",
        "Plain text without markup.": "Plain text without markup.",
        "<article><p>Short.</p></article>": "Short.",
        "<div>" * 3_000 + f"<p>{ONE}": ONE,
        f"<article>{f'<p>{ONE}' * 5_000}": " ".join([ONE] * 5_000),
    }
    assert extract_page_texts(spark, [*cases, None]) == [*cases.values(), ""]
    assert extract_page_texts(spark, []) == []


def test_extractor_learns_from_custom_annotations(spark):
    pages = [
        (f"<p>{generate_text(n, 30)}<aside>note {n}</aside>", f"note {n}")
        for n in range(40)
    ]
    annotated_df = spark.createDataFrame(
        [*pages, (None, None)], "html string, main_text string"
    )
    model = fit_extractor(annotated_df, Boosting(trees=10))
    assert extract_page_texts(spark, [f"<p>{ONE}<aside>last note</aside>"], model) == [
        "last note"
    ]
    with pytest.raises(ValueError, match="no annotated page"):
        fit_extractor(annotated_df.limit(0))
