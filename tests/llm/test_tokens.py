"""Test token encoding, decoding and counting against the sentencepiece and tokenizers libraries."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers.models import Unigram

from chartveil.llm.pieces import Decoder, Encoder, decode_pieces, encode_pieces
from chartveil.llm.queries import piece_round_trips, unigram_token_counts
from chartveil.llm.token_counts import PrefixTrie, count_tokens, log_probabilities
from chartveil.llm.vocabulary import DEFAULT_MODEL, Vocabulary, read_model
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.support.extracts import read_table

FRAGMENTS = [
    *"aabeinrst   ..,\n\t\0▁é”梦😀𝔘1",
    "<s>",
    "<0x41>",
    "the",
    " " * 20,
    "-" * 40,
    "�",
]


@pytest.fixture(scope="module")
def model(spark):
    return read_model(spark)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def make_garbled_texts(n_texts):
    """Return deliberately garbled texts, made up for the tests."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(n_texts)
    ]


def test_encoder_matches_sentencepiece_on_garbled_texts(model, library):
    texts = make_garbled_texts(3000)
    assert Encoder(model)(texts).to_pylist() == library.encode(texts)
    assert Encoder(model)([""]).to_pylist() == [[]]


def test_decoder_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(0)
    oversampled_ids = [
        0,
        1,
        2,
        library.piece_to_id("▁"),
        library.piece_to_id("▁the"),
    ] * 40
    ids = [
        rng.choices([*oversampled_ids, *range(400)], k=rng.randrange(7))
        for _ in range(5000)
    ]
    assert Decoder(model)(pa.array(ids, pa.list_(pa.int32()))) == list(
        map(library.decode, ids)
    )


def test_encoder_raises_on_sentencepiece_mismatch(model):
    encoder = Encoder(model)
    del encoder.vocabulary.scores["aa"]
    with pytest.raises(ValueError, match="differs from the sentencepiece"):
        encoder(["fine", "a" * 50])


def test_edge_case_and_long_texts_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 40_000)] * 2
    documents_df = table(spark, "documents", enumerate(texts)).selectExpr(
        "*", "0 ids", "0 decoded"
    )
    rows = decode_pieces(
        encode_pieces(documents_df, model, check_all=True), model
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.ids, row.decoded) == (
            library.encode(row.text or ""),
            row.text or "",
        )


def test_decoder_ignores_null_ids(spark, model, library):
    rows = [(None,), ([None, *library.encode("a b"), None],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    assert [
        row.decoded for row in decode_pieces(ids_df.coalesce(1), model).collect()
    ] == ["", "a b"]


def test_reads_model_from_explicit_path(spark, model):
    assert (
        read_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}")
        == model
    )


def test_sample_digests_match_sentencepiece_and_count_is_within_tolerance(
    spark, sample, library
):
    digests = {
        row.doc_id: row[1:] for row in piece_round_trips(spark, sample).collect()
    }
    for document in read_table(sample / "documents.parquet"):
        ids = library.encode(document["text"])
        ids_csv, decoded = ",".join(map(str, ids)), library.decode(ids)
        expected = len(ids), *(
            sha256(text.encode()).hexdigest() for text in (ids_csv, decoded)
        )
        assert digests[document["doc_id"]] == expected
    total_tokens = sum(
        row.n_tokens for row in unigram_token_counts(spark, sample).collect()
    )
    assert total_tokens == pytest.approx(
        sum(n_tokens for n_tokens, *_ in digests.values()), rel=0.03
    )


def test_trie_selects_segmentation_by_best_score_then_fewest_tokens():
    scores = {
        "a": -2.0,
        "b": -2.0,
        "ab": -4.0,
        "ba": -3.0,
        "aab": -7.0,
        "abab": -6.5,
        "bbb": -5.0,
    }

    def iter_segmentations(word):
        if not word:
            yield 0.0, 0
        for piece, score in scores.items():
            if word.startswith(piece):
                yield from (
                    (cost - score, n + 1)
                    for cost, n in iter_segmentations(word[len(piece) :])
                )

    trie = PrefixTrie(scores, byte_fallback=True)
    rng = random.Random(0)
    words = ["".join(rng.choices("ab", k=rng.randrange(10))) for _ in range(500)]
    assert list(map(trie.insert, words)) == [
        min(iter_segmentations(word))[1] for word in words
    ]
    assert len(trie) == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )
    assert (
        trie.insert("a梦b"),
        PrefixTrie(scores, byte_fallback=False).insert("a梦b"),
    ) == (5, 3)


def test_token_counts_match_tokenizers_library_on_full_texts(spark, model, library):
    scores = log_probabilities(Vocabulary(model).scores)
    byte_pieces = [(f"<0x{byte:02X}>", -1000.0) for byte in range(256)]
    unigram = Unigram(
        [("<unk>", -1000.0), *byte_pieces, *scores.items()], 0, byte_fallback=True
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *make_garbled_texts(500),
        generate_text(0, 40_000),
        "twice",
        "twice",
    ]
    documents_df = table(spark, "documents", enumerate(texts)).selectExpr(
        "*", "'x' AS n_tokens"
    )
    rows = count_tokens(documents_df, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_tokens == len(unigram.tokenize(library.normalize(row.text or "")))
