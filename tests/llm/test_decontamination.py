"""Test decontamination against reference SQL that compares all shingles. Items are synthetic."""

import random

import pytest

from chartveil.llm import frames
from chartveil.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    sketch_length,
)
from chartveil.llm.queries import benchmark_contamination
from chartveil.statements import load_statement
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    query_corpus,
    table,
    write_corpus,
)
from tests.support.results import assert_same_rows


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus with varied item lengths and containment above and below the threshold."""
    rng = random.Random(0)
    items = [
        generate_text(f"item {n}", size)
        for n, size in enumerate([2, 5, 6, 9, 14, 40, 150, 900] * 2)
    ]

    def make_document(seed):
        words = rng.choice(items).split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.05))])
        return f"{generate_text(seed, 50)} {rng.choice([excerpt, excerpt.upper(), excerpt.replace(' ', ', ')])}"

    texts = [*map(make_document, range(300)), *EDGE_CASE_TEXTS, *items, " ".join(items)]
    texts.append(f"{generate_text('long', 40_000)} {items[4]}")
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[*enumerate(texts), *[(None, items[5])] * 150, (0, texts[0])],
        benchmark=[*enumerate([*items, items[5], None, "?"]), (None, texts[1])],
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_contamination_matches_brute_force_shingle_comparison(
    spark, planted, monkeypatch, settings, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = query_corpus(planted, load_statement("benchmark_contamination"))
    assert_same_rows(benchmark_contamination(spark, planted), expected)
    assert {None, 0.8, 1.0} < {row["containment"] for row in expected}


def test_sample_contamination_matches_reference_sql(spark, sample):
    expected = query_corpus(sample, load_statement("benchmark_contamination"))
    assert_same_rows(benchmark_contamination(spark, sample), expected)
    assert any(row["contaminated"] for row in expected)


def test_sketch_length_stays_bounded_for_long_items():
    lengths = [sketch_length(2**exponent, 0.8) for exponent in range(2, 32)]
    assert lengths == sorted(lengths) and lengths[0] < lengths[-1] < 20


def test_conflicting_columns_are_overwritten_by_flagging_and_preserved_by_filtering(
    spark,
):
    item = generate_text("item", 20)
    documents_df = table(spark, "documents", [(1, item), (2, None)])
    documents_df = documents_df.selectExpr(
        "*", "7 AS digest", "8 AS item_id", "9 AS contaminated"
    )
    benchmark_df = table(spark, "benchmark", [(3, item)]).selectExpr("*", "0 AS item")
    flagged_df = flag_contamination(documents_df, benchmark_df).select(
        "doc_id", "digest", "item_id"
    )
    assert sorted(flagged_df.collect()) == [(1, 7, 3), (2, 7, None)]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.collect() == documents_df.filter("doc_id = 2").collect()


def test_empty_benchmark_drops_no_documents(spark):
    documents_df = table(spark, "documents", [(1, "a b c d e")])
    assert drop_contaminated(documents_df, table(spark, "benchmark")).count() == 1
