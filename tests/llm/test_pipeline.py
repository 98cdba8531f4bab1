"""The stages together, on a corpus that is made up for the tests, and all jobs on an empty one."""

import pytest

import corpus_pipeline
from chartveil.llm import queries
from chartveil.llm.chat import digest_chats, format_chats
from tests.llm.support import SYLLABLES, generate_text, table, write_corpus

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 40)
]
LONG_DOC = (120, generate_text("long", 30_000), "en")
DOC_WITHOUT_ID = (None, generate_text("no id", 80), None)
TOXIC_DOCS = [(n, f"{generate_text(n, 40)} idiot moron", "en") for n in range(200, 220)]

# Documents that each filtering stage must remove.
BAD_DOCS_BY_STAGE = {
    "toxicity": [*TOXIC_DOCS, (300, f"{generate_text(300, 40)} 1d10t m o r o n", "en")],
    "language_id": [(301, None, "en"), (302, "", None), (303, "12 + 34", "de")],
    "simhash_near_dedup": [
        (304, CLEAN_DOCS[0][1].upper(), "en"),
        (305, f"{LONG_DOC[1]} the"),
        CLEAN_DOCS[1],
    ],
    "decontamination": [(306, f"{generate_text(306, 500)} {BENCHMARK_ITEM}", "en")],
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    bad_docs = [row for rows in BAD_DOCS_BY_STAGE.values() for row in rows]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*CLEAN_DOCS, LONG_DOC, DOC_WITHOUT_ID, *bad_docs],
        labels=[
            *((row[0], 0) for row in CLEAN_DOCS),
            *((row[0], 1) for row in TOXIC_DOCS),
        ],
        benchmark=[(0, BENCHMARK_ITEM)],
    )


def collect_doc_ids(documents_df):
    return sorted(
        (row.doc_id for row in documents_df.select("doc_id").collect()), key=str
    )


def test_each_stage_removes_only_expected_documents(spark, corpus, scratch):
    conflicting_columns = (
        "row toxicity language rejected identity digest contaminated n_items".split()
    )
    documents_df = queries.read_table(spark, corpus, "documents")
    documents_df = documents_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )
    expected_ids = collect_doc_ids(documents_df)
    expected_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = scratch.keep(stage(spark, documents_df, str(corpus)))
        for doc_id, *_ in BAD_DOCS_BY_STAGE[name]:
            expected_ids.remove(doc_id)
        assert (collect_doc_ids(documents_df), documents_df.dtypes) == (
            expected_ids,
            expected_dtypes,
        ), name
    assert documents_df.select(*conflicting_columns).distinct().collect() == [
        ("mine",) * len(conflicting_columns)
    ]


def test_pipeline_returns_tokenized_clean_documents(spark, corpus):
    result_df = corpus_pipeline.run(spark, str(corpus))
    assert collect_doc_ids(result_df) == sorted(
        (row[0] for row in [*CLEAN_DOCS, LONG_DOC, DOC_WITHOUT_ID]), key=str
    )
    assert all(
        row.is_lossless and row.n_tokens == len(row.ids) > 0
        for row in result_df.collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.page_main_texts,
        queries.piece_round_trips,
        queries.unigram_token_counts,
        queries.simhash_groups,
        queries.benchmark_contamination,
        queries.document_languages,
        queries.nearest_neighbours,
        corpus_pipeline.run,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, str(write_corpus(tmp_path))).collect() == []


def test_empty_conversations_table_produces_no_chats(spark):
    assert digest_chats(format_chats(table(spark, "conversations"))).collect() == []
