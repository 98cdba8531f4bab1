"""Summarize a batch's keys as a few ranges to enable data skipping on sorted tables."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
MAX_BLOCKS = 4096
BLOCK_BITS_STEP = 10

Ranges = list[tuple[int, int]]


def compute_covering_ranges(df: DataFrame, column: str, block_bits: int = 8) -> Ranges:
    """Return at most ``MAX_RANGES`` ranges that cover all integers in ``column``.

    Values are grouped into blocks, which are widened until at most ``MAX_BLOCKS`` remain. Ranges
    are split at the largest gaps between blocks, so an old outlier key does not force a scan of
    every later key.
    """
    values_df = df.select(column).dropna()
    for bits in range(block_bits, 64, BLOCK_BITS_STEP):
        bounds_df = values_df.groupBy(F.shiftright(column, bits)).agg(
            F.min(column), F.max(column)
        )
        blocks = sorted(
            (low, high) for _, low, high in bounds_df.limit(MAX_BLOCKS + 1).collect()
        )
        if len(blocks) <= MAX_BLOCKS:
            break
    indices_by_gap_desc = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
    )
    split_points = sorted({0, *indices_by_gap_desc[: MAX_RANGES - 1], len(blocks)})
    return [
        (blocks[start][0], blocks[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]


def in_ranges(column: str, ranges: Ranges, margin: int = 0) -> Column:
    """Build a pushdown-compatible predicate for values within ``margin`` of any range."""
    predicates = (
        F.col(column).between(low - margin, high + margin) for low, high in ranges
    )
    return reduce(or_, predicates, F.lit(False))
