"""Test the permutation index against brute-force nearest neighbour search."""

from collections import defaultdict

import numpy as np
import pytest

from chartveil.llm import neighbours
from chartveil.llm.neighbours import (
    EXHAUSTIVE,
    build_index,
    choose_effort,
    search,
    select_valid_vectors,
)
from chartveil.llm.permutations import InvertedFile
from chartveil.llm.queries import nearest_neighbours
from tests.llm.support import table, write_corpus

K = 20


def exact_neighbours(vectors, query_id):
    scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
    return [
        n for n in np.argsort(-scores, kind="stable")[: K + 1].tolist() if n != query_id
    ][:K]


def make_vectors(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    if kind == "clustered":
        vectors = (
            rng.normal(size=(40, 48))[rng.integers(40, size=len(vectors))] + vectors / 2
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "of many lengths":
        vectors *= rng.lognormal(0, 0.5, size=(len(vectors), 1))
    if kind == "a third copies":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


def collect_neighbour_lists(neighbours_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        neighbours_by_query[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def test_inverted_file_computes_spearman_footrule():
    rng = np.random.default_rng(0)
    prefixes = np.array([rng.permutation(12)[:5] for _ in range(40)])
    ranks = np.full((40, 12), 5)
    np.put_along_axis(ranks, prefixes, np.arange(5), axis=1)
    distances = InvertedFile(prefixes, 12).footrule(InvertedFile(prefixes[:7], 12))
    assert (distances == np.abs(ranks[:7, None] - ranks).sum(axis=2)).all()


@pytest.mark.parametrize(
    "kind", ["uniform", "clustered", "of many lengths", "a third copies"]
)
def test_reaches_target_recall_without_exhaustive_search(spark, kind, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 200)
    vectors = make_vectors(kind)
    valid_df = select_valid_vectors(
        table(spark, "embeddings", enumerate(vectors.tolist()))
    )
    index = build_index(valid_df, shard_size=1500)
    queries_df = index.entries.filter("vec_id % 20 = 0").select("vec_id", "vector")
    effort, _ = choose_effort(index, queries_df, K)
    actual = collect_neighbour_lists(search(index, queries_df, K, effort))
    hits = [
        len({*actual[q]} & {*exact_neighbours(vectors, q)})
        for q in range(0, len(vectors), 20)
    ]
    assert np.mean(hits) >= 0.9 * K and effort != EXHAUSTIVE
    shard_sizes = [size for _, size in index.entries.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == len(vectors) and max(shard_sizes) < 1700


def test_shard_is_replicated_once_per_query_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 100)
    probes_df = spark.range(301).selectExpr("id AS query_id", "id DIV 300 AS shard")
    queries_df, replicas_df = neighbours._assign_query_blocks(
        probes_df, spark.range(3).toDF("shard")
    )
    expected_blocks = [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert sorted(replicas_df.collect()) == expected_blocks
    assert (
        sorted(queries_df.select("shard", "block").distinct().collect())
        == expected_blocks
    )
    assert queries_df.count() == 301


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [-infinity, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.5]),
        (3, [2.0, 0.0]),
        (2, [0.0, 4.0]),
        (1, [-1.0, 0.0]),
        (3, [2.0, 0.0]),
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    actual = nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).collect()
    assert sorted(row[:4] for row in actual) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_single_vector_has_no_neighbours(spark, tmp_path):
    assert nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=[(0, [1.0])])
    ).isEmpty()
