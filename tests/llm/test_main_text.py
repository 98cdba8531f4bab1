"""The chain model against brute force, and extraction from pages made up for the tests."""

from itertools import pairwise, product

import numpy as np
import pytest

from chartveil.llm.crf import ChainModel, compute_marginals
from chartveil.llm.html_blocks import Page
from chartveil.llm.main_text import (
    bootstrap_extractor,
    extract_main_text,
    fit_extractor,
    main_text,
)
from chartveil.llm.page_layouts import generate_page
from chartveil.llm.queries import page_main_texts
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.support.extracts import read_table

TITLE = generate_text(1, 6)
FIRST = generate_text(2, 60) + "."
SECOND = generate_text(3, 45) + "."
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><h2>Why</h2><p>{SECOND}</p>"
LINES = [TITLE, FIRST, "Yes.", "Why", SECOND]
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>About</a></ul>"
OTHER_PARAGRAPH = f"<p>{generate_text(4, 90)}.</p>"

LAYOUTS = {
    "html5": f"""<header><h1>The Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}
        </article><section id=comments><article>{OTHER_PARAGRAPH}</article><article>{OTHER_PARAGRAPH}</article>
        </section></main><aside>{OTHER_PARAGRAPH}</aside><footer>{OTHER_PARAGRAPH}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class=cookie-banner>{OTHER_PARAGRAPH}</div><div id=mainMenu>
        {LINKS}</div><div class="entry-content">{ARTICLE}<div class=ad-slot>{OTHER_PARAGRAPH}</div></div>
        <div class="comment-list">{OTHER_PARAGRAPH * 4}</div><div class=site-footer>&copy; Site</div>""",
    "furniture inside": f"""<article><div class=share>{LINKS}</div>{ARTICLE}<aside>{OTHER_PARAGRAPH}</aside>
        <form><p>Get our weekly letter.</p><input></form><div class=comments>{OTHER_PARAGRAPH}</div>
        <footer>Filed under news</footer></article>""",
    "table": f"""<table><tr><td>{LINKS}<td>{ARTICLE}<td><a href=/x>Buy now</a><tr><td>&copy; Site
        </table>""",
    "bare": f"""<div>{LINKS}</div><div>{ARTICLE}</div><div><h3>2 comments</h3><div>{OTHER_PARAGRAPH}</div>
        </div><div>All rights reserved.</div>""",
    "framed by a form": f"<form><div class=nav>{LINKS}</div><div id=content>{ARTICLE}</div></form>",
    "alone": ARTICLE,
}


@pytest.fixture(scope="module")
def model(spark):
    return bootstrap_extractor(table(spark, "pages"))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 7] * 10:
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        paths = np.array(list(product([0, 1], repeat=length)))
        path_weights = np.exp(
            paths @ scores
            + [sum(transitions[pair] for pair in pairwise(path)) for path in paths]
        )
        crf = ChainModel(dict(enumerate(scores.tolist())), transitions.tolist())
        assert (
            crf.decode([[n] for n in range(length)])
            == paths[path_weights.argmax()].tolist()
        )

        sequence_mask = np.arange(9)[:, None] < length
        marginals, transition_counts = compute_marginals(
            np.resize(scores, (9, 1)), sequence_mask, transitions
        )
        assert marginals[:length, 0] == pytest.approx(
            path_weights @ paths / path_weights.sum()
        )
        zero_to_one_counts = (np.diff(paths) == 1).sum(axis=1)
        assert transition_counts[0, 1] == pytest.approx(
            path_weights @ zero_to_one_counts / path_weights.sum()
        )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c\n\t&#233;&nbsp;d<p>e<br>f",
            ["a &lt; bc é d", "e", "f"],
        ),
        (
            '<script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><title>t</title>z',
            ["z"],
        ),
        (
            '<p hidden>x</p><div style="display: none">y</div><a title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("</div></p><![odd[x]]><p>a<p class='cut", ["a"]),
        (f"a&#{'9' * 5000};&#xD800;", ["a\ufffd\ufffd"]),
        ("<div>" * 20_000 + "deep &amp", ["deep &"]),
    ],
    ids=["references", "scripts", "hidden", "broken", "no characters", "deep"],
)
def test_malformed_html_is_parsed_into_visible_text_blocks(html, blocks):
    page = Page(html)
    assert [block.text for block in page.blocks] == blocks
    assert len(page.features()) == len(blocks)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert main_text(LAYOUTS[layout], model).split("\n") == LINES


def test_block_label_accuracy_on_held_out_pages(model):
    is_correct = []
    for seed in range(10_000, 10_300):
        html, expected_text = generate_page(seed, generate_text(0, 3000).split())
        page, expected_lines = Page(html), set(expected_text.split("\n"))
        labels = model.decode(page.features())
        is_correct += [
            label == (b.text in expected_lines)
            for b, label in zip(page.blocks, labels, strict=True)
        ]
    assert np.mean(is_correct) > 0.97


def test_extracts_edge_case_and_long_pages_without_truncation(spark, model):
    long_page = f"<nav>{LINKS}</nav><article>{ARTICLE * 2000}</article>"
    pages_df = table(
        spark, "pages", [(1, None, html) for html in [long_page, *EDGE_CASE_TEXTS] * 2]
    )
    rows = extract_main_text(pages_df.selectExpr("*", "0 AS text"), model).collect()
    texts = {row.html: row.text for row in rows}
    assert len(rows) == 2 * len(texts)
    assert texts[None] == texts[""] == texts[" \t\n"] == ""
    assert texts[long_page].split("\n") == LINES * 2000


def test_extractor_learns_from_custom_labels(spark):
    pages = [
        (f"<aside>keep {n}</aside><article>drop</article>", f"keep {n}")
        for n in range(20)
    ]
    labelled_df = spark.createDataFrame(
        [*pages, (None, "x")], "html string, main_text string"
    )
    assert (
        main_text(
            "<aside>new</aside><article>old</article>", fit_extractor(labelled_df)
        )
        == "new"
    )
    assert main_text(ARTICLE, fit_extractor(labelled_df.limit(0))) == ""


def test_sample_main_texts_match_article_elements(spark, sample):
    rows_by_id = {row.page_id: row for row in page_main_texts(spark, sample).collect()}
    for page in read_table(sample / "pages.parquet"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        expected = "\n".join(block.text for block in Page(article).blocks)
        assert rows_by_id[page["page_id"]][1:] == (page["url"], expected, len(expected))
