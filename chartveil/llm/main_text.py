"""Main text extraction (boilerplate removal) for web pages.

A page is parsed into a sequence of leaf blocks, which a conditional random field labels jointly.
This keeps a short line between two paragraphs and drops a long one between two menus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.llm.batches import map_each_text, sanitize_utf8
from chartveil.llm.crf import MAX_CHAIN_LENGTH, ChainModel, fit_chain_model
from chartveil.llm.frames import hash_uniform, sample_rows
from chartveil.llm.html_blocks import Page
from chartveil.llm.page_layouts import generate_page

VOCABULARY_SAMPLE_PAGES = 100
N_WORDS = 2000
FALLBACK_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit".split()


def extract_main_text(
    pages: DataFrame, model: ChainModel, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article blocks of each full page, one per line.

    Character references are decoded and whitespace within a block is collapsed. A ``<br>`` ends a
    block. Null pages, empty pages and pages without an article yield an empty string. Duplicate
    rows are kept and an existing ``text`` column is overwritten. Requires no shuffle.
    """
    return pages.withColumn(
        "text", map_each_text(html, partial(main_text, model=model), "string")
    )


def main_text(html: str, model: ChainModel) -> str:
    page = Page(html)
    labels = model.decode(page.features())
    return "\n".join(
        block.text
        for block, is_main in zip(page.blocks, labels, strict=True)
        if is_main
    )


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> ChainModel:
    """Train an extractor on ``html`` pages labelled with their ``main_text``, one block per line.

    Samples up to about ``max_pages`` pages and collects at most twice that many chains of up to 64
    blocks. Rows with nulls are ignored. A model trained on no pages extracts nothing.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                batch["html"].to_pylist(), batch["main_text"].to_pylist(), strict=True
            )
            if chains := [
                chain for pair in pairs for chain in _iter_labelled_chains(*pair)
            ]:
                yield pa.RecordBatch.from_pylist(chains)

    valid_df = labelled_pages.select("html", "main_text").dropna()
    valid_df = valid_df.withColumns(
        {name: sanitize_utf8(name) for name in valid_df.columns}
    )
    sample_df = valid_df.filter(hash_uniform("html") * valid_df.count() < max_pages)
    chains_df = sample_df.mapInArrow(
        featurize, "features array<array<string>>, labels array<boolean>"
    )
    train_table = (
        chains_df.orderBy(hash_uniform("features", "labels"))
        .limit(2 * max_pages)
        .toArrow()
    )
    return fit_chain_model(
        train_table["features"].to_pylist(), train_table["labels"].to_pylist()
    )


def _iter_labelled_chains(html: str, reference_text: str) -> Iterator[dict]:
    page = Page(html)
    lines = {" ".join(line.split()) for line in reference_text.split("\n")}
    features = page.features()
    labels = [block.text in lines for block in page.blocks]
    for start in range(0, len(labels), MAX_CHAIN_LENGTH):
        span = slice(start, start + MAX_CHAIN_LENGTH)
        yield {"features": features[span], "labels": labels[span]}


def bootstrap_extractor(
    pages: DataFrame, html: str = "html", n_pages: int = 800
) -> ChainModel:
    """Train without manual labels, on ``n_pages`` synthetic pages using the crawl's vocabulary."""
    crawl_df = pages.select(F.col(html).alias("html"))
    sample_df = sample_rows(crawl_df, "html", crawl_df.count(), VOCABULARY_SAMPLE_PAGES)
    words_df = sample_df.select(
        F.posexplode(map_each_text("html", _extract_words, "array<string>"))
    )
    words = [
        row.col
        for row in words_df.orderBy(hash_uniform("pos", "col")).limit(N_WORDS).collect()
    ]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            generated = [
                generate_page(seed, words or FALLBACK_WORDS)
                for seed in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                list(zip(*generated, strict=True)), ["html", "main_text"]
            )

    seeds_df = pages.sparkSession.range(n_pages)
    return fit_extractor(
        seeds_df.mapInArrow(generate_batches, "html string, main_text string"), n_pages
    )


def _extract_words(html: str) -> list[str]:
    words = (word for block in Page(html).blocks for word in block.text.split())
    return [word for word in words if word.isalpha() and len(word) <= 20]
