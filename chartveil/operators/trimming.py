"""Iteratively remove outliers from each group until convergence (sigma clipping).

Each iteration needs only the group's count, sum and sum of squares, and removes values only from
the two tails. Spark therefore aggregates each group to those sums and its most extreme distinct
values, and a task trims that summary until it converges or exhausts a tail. Groups that exhaust
a tail get another pass over their remaining values. Bounds are computed with integer arithmetic,
so a value exactly on the threshold is classified correctly.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartveil.operators.joins import union_all
from chartveil.operators.numbering import Materializer
from chartveil.operators.ranking import MAX_TOP, top_n_per_group
from chartveil.session import send_with_tasks

# Split values into two nine-digit parts before squaring, so the sums fit in a 38-digit decimal.
PART = 10**9

PROGRESS_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "settled": pa.bool_(),
        "n_values": pa.int64(),
        "n_kept": pa.int64(),
        "n_trims": pa.int32(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
        "low": pa.int64(),
        "high": pa.int64(),
    }
)


def trim_outliers(
    df: DataFrame,
    group_col: str,
    value: Column,
    deviations: int,
    materialize: Materializer,
    tail_size: int = MAX_TOP,
) -> DataFrame:
    """Trim values more than ``deviations`` sample standard deviations from their group's mean.

    Group and value must be non-null integers. Return one row per group with ``n_values``,
    ``n_trims``, and the ``n_kept``, ``mean``, ``stddev``, ``low`` and ``high`` of the inliers.
    """
    value_counts = materialize(
        df.groupBy(F.col(group_col).alias("group"), value.alias("value")).agg(
            F.count("*").alias("n")
        )
    )
    pass_results = []
    while True:
        progress = _summarize(value_counts, tail_size).mapInArrow(
            partial(_trim_batches, deviations=deviations),
            from_arrow_schema(PROGRESS_SCHEMA),
        )
        pass_results.append(materialize(progress))
        unconverged_groups = (
            pass_results[-1].where(~F.col("settled")).select("group", "low", "high")
        )
        if unconverged_groups.isEmpty():
            break
        within_bounds = F.col("value").between(F.col("low"), F.col("high"))
        inliers = value_counts.join(unconverged_groups, "group").where(within_bounds)
        value_counts = materialize(inliers.drop("low", "high"))

    stat_columns = ("n_kept", "mean", "stddev", "low", "high")
    final_stats = (F.max_by(name, "settled").alias(name) for name in stat_columns)
    return (
        union_all(pass_results)
        .groupBy(F.col("group").alias(group_col))
        .agg(
            F.max("n_values").alias("n_values"),
            F.sum("n_trims").alias("n_trims"),
            *final_stats,
        )
    )


def _summarize(value_counts: DataFrame, tail_size: int) -> DataFrame:
    n = F.col("n").cast("decimal(18,0)")
    upper = F.expr(f"value div {PART}")
    lower = F.col("value") % PART
    summary = value_counts.groupBy("group").agg(
        F.sum("n").alias("count"),
        F.sum(n * F.col("value")).alias("total"),
        F.array(
            F.sum(n * (lower * lower)),
            F.sum(n * (2 * upper * lower)),
            F.sum(n * (upper * upper)),
        ).alias("square_parts"),
    )
    for tail, sort_order in (("lowest", F.asc("value")), ("highest", F.desc("value"))):
        tail_df = top_n_per_group(
            value_counts, ["group"], [sort_order], tail_size, "rank"
        )
        ranked_values = F.sort_array(F.collect_list(F.struct("rank", "value", "n")))
        summary = summary.join(
            tail_df.groupBy("group").agg(ranked_values.alias(tail)), "group"
        )
    return summary


@send_with_tasks
def _trim_batches(
    batches: Iterator[pa.RecordBatch], deviations: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        progress = [_trim_group(summary, deviations) for summary in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(progress, PROGRESS_SCHEMA)


def _trim_group(summary: dict, deviations: int) -> dict:
    count = summary["count"]
    total = int(summary["total"])
    sum_squares = sum(
        int(part) * PART**power for power, part in enumerate(summary["square_parts"])
    )
    lower_tail = deque(summary["lowest"])
    upper_tail = deque(summary["highest"])
    progress = {
        "group": summary["group"],
        "n_values": count,
        "n_trims": 0,
        "settled": False,
    }

    while lower_tail and upper_tail:
        # To stay in integers, scale the variance by count * (count - 1) and the threshold by count.
        scaled_variance = count * sum_squares - total**2
        scaled_threshold = math.isqrt(
            deviations**2 * count * scaled_variance // max(count - 1, 1)
        )
        low = progress["low"] = max(
            -((scaled_threshold - total) // count), lower_tail[0]["value"]
        )
        high = progress["high"] = min(
            (total + scaled_threshold) // count, upper_tail[0]["value"]
        )

        outliers = []
        for tail in (lower_tail, upper_tail):
            while tail and not low <= tail[0]["value"] <= high:
                outliers.append(tail.popleft())
        if not outliers:
            stddev = (
                math.sqrt(scaled_variance / (count * (count - 1)))
                if count > 1
                else None
            )
            progress.update(
                settled=True, n_kept=count, mean=total / count, stddev=stddev
            )
            break

        progress["n_trims"] += 1
        for outlier in outliers:
            count -= outlier["n"]
            total -= outlier["n"] * outlier["value"]
            sum_squares -= outlier["n"] * outlier["value"] ** 2
    return progress
