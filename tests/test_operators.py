"""Operator tests against brute-force references on synthetic data with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chartveil import session
from chartveil.errors import ConfigurationError
from chartveil.operators.asof import asof_join
from chartveil.operators.components import connected_components
from chartveil.operators.cooccurrence import count_shared_baskets
from chartveil.operators.distinct import count_row_occurrences, partial_count_distinct
from chartveil.operators.intervals import merge_intervals
from chartveil.operators.joins import join_null_safe, filter_new_rows
from chartveil.operators.numbering import number_rows
from chartveil.operators.ranges import MAX_RANGES, compute_covering_ranges, in_ranges
from chartveil.operators.ranking import MAX_TOP, top_n_per_group
from chartveil.operators.salting import SALT, find_hot_keys, join_salted
from chartveil.operators.trimming import trim_outliers
from tests.support.extracts import parse_timestamp
from tests.support.results import (
    assert_consecutive,
    assert_same_rows,
    column,
    collect_rows,
)


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_identical_rows_in_skewed_partitions_get_consecutive_numbers(spark, scratch):
    skewed_df = spark.range(0, 3000, numPartitions=12).filter("id < 700 OR id > 2990")
    numbered = number_rows(
        skewed_df.select(F.lit("same")), "number", 2**40, scratch.keep
    )
    assert (numbered.n_rows, numbered.next_number) == (709, 2**40 + 709)
    assert_consecutive(column(collect_rows(numbered.rows), "number"), 2**40)


def test_row_numbers_follow_sort_order_regardless_of_split_size(
    spark, scratch, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(5000).orderBy(F.desc("id")), "number", 0, scratch.keep
    ).rows
    for split_bytes in ("1k", "1g"):
        settings({"spark.sql.files.maxPartitionBytes": split_bytes})
        assert numbered_df.filter("id + number = 4999").count() == 5000


def test_numbering_empty_input_does_not_advance_next_number(spark, scratch):
    numbered = number_rows(spark.range(0), "number", 7, scratch.keep)
    assert (numbered.rows.count(), numbered.next_number) == (0, 7)


def test_null_safe_joins_match_null_keys(spark):
    left_df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    right_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    joined_df = join_null_safe(left_df, right_df, ["key"], "left")
    assert collect_row_counts(joined_df) == Counter(
        [(1, "one"), (2, None), (None, "none")]
    )
    assert collect_row_counts(filter_new_rows(left_df, right_df, "key")) == Counter(
        [(2,)]
    )


def test_ranges_cover_all_keys_and_exclude_large_gaps(spark):
    keys_df = spark.range(20_000).selectExpr("IF(id < 3, -id * 1e15, id * 300) AS key")
    keys_df = keys_df.selectExpr("CAST(key AS bigint) AS key").union(
        spark.sql("SELECT NULL")
    )
    ranges = compute_covering_ranges(keys_df, "key")
    assert keys_df.filter(in_ranges("key", ranges)).count() == 20_000
    assert (
        len(ranges) <= MAX_RANGES
        and sum(high - low for low, high in ranges) < 6_000_000
    )
    assert compute_covering_ranges(keys_df.limit(0), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_spreads_duplicates_and_matches_unsalted_join(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 1000 END AS key"
    fact_df = spark.range(0, 60_000, numPartitions=64).selectExpr(key_expr)
    dim_df = spark.range(900).selectExpr("id AS key", "-id AS detail")
    hot_keys = find_hot_keys(fact_df, "key")
    assert hot_keys.hot_values == (7,)

    joined_df = join_salted(fact_df, dim_df, hot_keys, how).drop(SALT)
    assert collect_row_counts(joined_df) == collect_row_counts(
        fact_df.join(dim_df, "key", how)
    )
    partition_counts = collect_row_counts(joined_df.select(F.spark_partition_id()))
    assert max(partition_counts.values()) < 0.2 * partition_counts.total()


def test_partial_distinct_counts_sum_to_exact_count(spark):
    numbers = [*range(-70, 200), 5, 5, -(2**63), 2**63 - 1, None]
    df = spark.createDataFrame(
        [*(("a", n) for n in numbers), ("b", None)], "key string, n long"
    )
    counts_df = (
        partial_count_distinct(df, ["key"], "n").groupBy("key").sum("n_distinct")
    )
    assert collect_row_counts(counts_df) == Counter(
        [("a", len(set(numbers)) - 1), ("b", 0)]
    )


@pytest.mark.parametrize("n_rows", [3000, 12_000])
def test_duplicate_counts_are_exact_with_bounded_partition_size(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 500)
    df = spark.range(n_rows).selectExpr("if(id % 3 = 0, NULL, id DIV 2) AS n")
    df = df.selectExpr(
        "if(n % 2 = 0, array(n DIV 2, NULL), array(NULL, n DIV 2)) AS pair"
    )
    counts_df = count_row_occurrences(df)
    expected = Counter(str(row.pair) for row in df.collect())
    assert sorted((str(pair), n) for pair, n in counts_df.collect()) == sorted(
        expected.items()
    )
    assert (
        max(collect_row_counts(counts_df.select(F.spark_partition_id())).values())
        <= 500
    )


def test_top_n_rejects_limit_too_large_for_pushdown(spark):
    with pytest.raises(ConfigurationError, match="rows per group"):
        top_n_per_group(spark.range(1), ["id"], ["id"], MAX_TOP + 1, "rank")


def test_merge_intervals_matches_sequential_merge(spark):
    rng, intervals = random.Random(1), []
    for _ in range(300):
        start = date(2020, 1, 1) + timedelta(rng.randrange(900))
        length = timedelta(rng.choice([0, 0, 0, 1, 3, 40]))
        intervals.append((rng.choice(["hot", "hot", "b", None]), start, start + length))

    expected = []
    for key, start, end in sorted(intervals, key=lambda row: (str(row[0]), row[1])):
        last = expected[-1] if expected and expected[-1][0] == key else None
        if last and (start - last[3]).days <= 3:
            last[3:] = max(last[3], end), last[4] + 1
        else:
            expected.append([key, last[1] + 1 if last else 1, start, end, 1])

    df = spark.createDataFrame(intervals, "key string, first date, last date")
    merged_df = merge_intervals(df, ["key"], F.col("first"), F.col("last"), max_gap=3)
    assert collect_row_counts(merged_df) == Counter(map(tuple, expected))


def test_asof_join_matches_brute_force_search(spark, scratch):
    rng = random.Random(2)
    tolerance = timedelta(days=2)

    def generate_key_and_timestamp():
        ts = parse_timestamp("2021-03-01") + timedelta(hours=6 * rng.randrange(200))
        return rng.choice(["hot", "hot", "b", None]), (
            None if rng.random() < 0.05 else ts
        )

    readings = [(*generate_key_and_timestamp(), rng.randrange(5)) for _ in range(150)]
    probes = [(*generate_key_and_timestamp(), probe_id) for probe_id in range(300)]

    def find_latest_reading(key, ts):
        matches = [
            (read_at, value)
            for row_key, read_at, value in readings
            if key and row_key == key
        ]
        recent = [
            reading
            for reading in matches
            if ts and reading[0] and ts - tolerance <= reading[0]
        ]
        return max(
            (reading for reading in recent if reading[0] <= ts), default=(None, None)
        )

    joined_df = asof_join(
        spark.createDataFrame(
            probes, "key string, probed_at timestamp_ntz, number int"
        ),
        spark.createDataFrame(readings, "key string, read_at timestamp_ntz, value int"),
        "key",
        "probed_at",
        "read_at",
        tolerance,
        scratch.keep,
    )
    assert collect_row_counts(joined_df) == Counter(
        (*probe, *find_latest_reading(*probe[:2])) for probe in probes
    )


def test_connected_components_on_chain_star_and_random_edges(spark, scratch):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(500, 700)),
        *((rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)),
        (2000, 2000),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame([*edges, *edges[:9], (2001, None)], "a int, b int")
    expected = (
        (node, min(members)) for node, members in components.items() if len(members) > 1
    )
    assert collect_row_counts(
        connected_components(edges_df, "a", "b", scratch.keep)
    ) == Counter(expected)


@pytest.mark.parametrize("sizes", [{}, {"rows_per_block": 90, "items_per_tile": 7}])
def test_cooccurrence_counts_match_brute_force_pair_counts(spark, sizes):
    rng = random.Random(4)
    items = [*map(str, range(40)), "Ｐ", "😀"]
    baskets = [items, *(rng.sample(items, rng.randrange(6)) for _ in range(150))]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    memberships = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(memberships, "patient int, code string")
    counts_df = count_shared_baskets(df, "patient", "code", **sizes)
    assert collect_row_counts(counts_df) == Counter(
        (*pair, count) for pair, count in pair_counts.items()
    )


def reference_trim_outliers(group_id, values):
    remaining, n_trims = list(map(Fraction, values)), 0
    while len(remaining) > 1:
        mean, variance = statistics.mean(remaining), statistics.variance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            break
        remaining, n_trims = inliers, n_trims + 1
    return {
        "test": group_id,
        "n_values": len(values),
        "n_trims": n_trims,
        "n_kept": len(remaining),
        "mean": float(statistics.mean(remaining)),
        "stddev": float(statistics.stdev(remaining)) if len(remaining) > 1 else None,
        "low": int(min(remaining)),
        "high": int(max(remaining)),
    }


@pytest.mark.parametrize("end_size", [MAX_TOP, 15])
def test_trim_outliers_matches_iterative_sigma_clipping(spark, scratch, end_size):
    rng = random.Random(5)
    groups = [
        [int(rng.gauss(1000, 50)) for _ in range(400)]
        + [3**power for power in range(37)],
        [int(rng.choice([-100, 100]) * rng.paretovariate(2)) for _ in range(400)],
        [0] * 17 + [3, -3],
        [10**18 - 1] * 30 + [1 - 10**18],
        [5, 5],
        [7],
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    df = spark.createDataFrame(rows, "test bigint, result bigint")
    trimmed_df = trim_outliers(df, "test", F.col("result"), 3, scratch.keep, end_size)
    assert_same_rows(
        trimmed_df, [reference_trim_outliers(*group) for group in enumerate(groups)]
    )
