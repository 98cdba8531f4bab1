"""Audit whether the secret date offsets can be recovered from a release's row order.

If rows are sorted by unshifted date, the mean date of a row's neighbours approximates its unshifted
date plus the mean offset. Comparing the row's own date with that mean reveals the patient's offset.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.functions.dates import day_of
from chartveil.functions.pseudonyms import MAX_SHIFT_DAYS
from chartveil.operators.joins import join_derived, union_all
from chartveil.operators.numbering import ROW_BITS, Materializer, number_rows
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.release.pipeline import Release, open_release
from chartveil.session import run_concurrently, send_with_tasks
from chartveil.sources.extract import Source
from chartveil.sources.locations import PathLike, ScratchSpace
from chartveil.sources.schemas import create_literal_df

logger = logging.getLogger(__name__)

AUDITED_DATES = {
    "encounter": "admit_date",
    "diagnosis": "admit_date",
    "vital": "measure_date",
    "procedures": "admit_date",
    "prescribing": "order_date",
    "lab_result": "result_date",
    "condition": "report_date",
}

MEAN_OFFSET = -(MAX_SHIFT_DAYS + 1) / 2
N_NEIGHBOURS = 200
POINTS_PER_BLOCK = 2**14

# An offset counts as recovered if its estimate is within TOLERANCE_DAYS. A table leaks if its
# recovery rate exceeds the random-order baseline by more than MAX_EXCESS_RECOVERY_RATE.
TOLERANCE_DAYS = 14
MAX_EXCESS_RECOVERY_RATE = 0.05
MIN_PATIENTS = 500

ESTIMATE_COLUMNS = (
    "guess_by_id",
    "guess_by_storage",
    "guess_control",
    "guess_at_random",
)


def offset_recovery_audit(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Check whether a release's row ids or storage order leak date offsets.

    Writes any missing tables first and logs the result for each table. Returns the estimates from
    ``estimate_offsets``. These include the true offsets, so keep them separate from the release.
    """
    release = open_release(spark, source, workspace)
    release.run()
    estimates = estimate_offsets(release)
    for result in compute_recovery_rates(estimates).collect():
        logger.log(
            logging.ERROR if result.leaks else logging.INFO, "Offsets: %s", result
        )
    return estimates.drop("guess_at_random")


def estimate_offsets(release: Release) -> DataFrame:
    """Return the true offset and its estimates under four row orderings, per table and patient.

    Row id order and storage order are available to an attacker. Ordering by unshifted date is a
    positive control that simulates a leak, and random order provides the chance baseline.
    """
    table_names = [name for name in release.finished() if name in AUDITED_DATES]
    point_dfs = run_concurrently(
        release.spark,
        lambda name: _aggregate_encounter_points(name, release.table(name).read()),
        table_names,
    )
    crosswalks = release.vault.read()
    with ScratchSpace(release.spark) as scratch:
        points = scratch.keep(union_all(point_dfs))
        identified_points = points.join(crosswalks.patients, "patid").join(
            crosswalks.encounters, "encounterid"
        )
        unshifted_day = F.col("day") - F.col("date_shift")
        orderings = {
            "guess_by_id": (points, ["first_id"]),
            "guess_by_storage": (points, ["first_place"]),
            "guess_control": (
                identified_points,
                [unshifted_day, "pat_enc_csn_id", "pat_id"],
            ),
            "guess_at_random": (points, [F.xxhash64("first_id")]),
        }

        def estimate_for_ordering(name: str) -> DataFrame:
            return _estimate_from_neighbours(
                *orderings[name], scratch.keep
            ).withColumnRenamed("guess", name)

        patient_estimates = (
            union_all(
                run_concurrently(release.spark, estimate_for_ordering, ESTIMATE_COLUMNS)
            )
            .groupBy("table_name", "patid")
            .agg(
                F.count(ESTIMATE_COLUMNS[0]).alias("n_points"),
                *(F.median(c).alias(c) for c in ESTIMATE_COLUMNS),
            )
        )
        audit = join_derived(patient_estimates, crosswalks.patients, "patid")
        columns = ("table_name", "pat_id", "n_points", "date_shift", *ESTIMATE_COLUMNS)
        return ScratchSpace(release.spark).keep(audit.select(*columns))


def compute_recovery_rates(estimates: DataFrame) -> DataFrame:
    """Return each table's offset recovery rate under each ordering, with a ``leaks`` flag."""

    def recovery_rate(column: str) -> Column:
        return F.avg(
            (F.abs(F.col(column) - F.col("date_shift")) <= TOLERANCE_DAYS).cast("int")
        )

    excess_rate = F.greatest(
        recovery_rate("guess_by_id"), recovery_rate("guess_by_storage")
    ) - recovery_rate("guess_at_random")
    return estimates.groupBy("table_name").agg(
        F.count("*").alias("n_patients"),
        *(
            recovery_rate(column).alias(column.replace("guess", "share"))
            for column in ESTIMATE_COLUMNS
        ),
        (
            (F.count("*") >= MIN_PATIENTS) & (excess_rate > MAX_EXCESS_RECOVERY_RATE)
        ).alias("leaks"),
    )


def _aggregate_encounter_points(table_name: str, df: DataFrame) -> DataFrame:
    """Aggregate dated rows to one point per patient and encounter, so each has equal weight."""
    day = F.unix_date(day_of(AUDITED_DATES[table_name]))
    with_metadata = df.select("*", "_metadata.file_name", "_metadata.row_index")
    file_names = sorted(
        row.file_name for row in with_metadata.select("file_name").distinct().collect()
    )
    lookup_schema = {"file_no": "bigint", "file_name": "string"}
    file_lookup = create_literal_df(
        df.sparkSession, lookup_schema, list(enumerate(file_names))
    )
    # Encode the position as a number, as min() on a string would force a sort-based aggregation.
    storage_position = F.shiftleft("file_no", ROW_BITS) + F.col("row_index")
    return (
        with_metadata.filter(day.isNotNull())
        .join(F.broadcast(file_lookup), "file_name")
        .groupBy(F.lit(table_name).alias("table_name"), "patid", "encounterid")
        .agg(
            F.min(day).alias("day"),
            F.min(RESEARCH_TABLES[table_name].key).alias("first_id"),
            F.min(storage_position).alias("first_place"),
        )
    )


def _estimate_from_neighbours(
    points: DataFrame, sort_keys: list[Column | str], keep: Materializer
) -> DataFrame:
    """Estimate each point's offset from its neighbours when ordered by ``sort_keys``.

    Most points share an Arrow batch with all their neighbours. Only those near a boundary need a
    second shuffle.
    """
    sorted_points = points.orderBy("table_name", *sort_keys).select(
        "table_name", "patid", "day"
    )
    ranked = number_rows(sorted_points, "rank", 0, keep).rows
    output_schema = (
        f"{ranked.schema.toNullable().toDDL()}, mean_day double, is_near_end boolean"
    )
    batch_means = ranked.mapInArrow(_add_rolling_means, output_schema)
    boundary_means = _means_across_runs(batch_means.filter("is_near_end"))
    estimate = F.col("day") + MEAN_OFFSET - F.col("mean_day")
    means = union_all([batch_means.filter(F.isnotnull("mean_day")), boundary_means])
    return means.select("table_name", "patid", estimate.alias("guess"))


@send_with_tasks
def _add_rolling_means(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``mean_day`` for points whose rolling window fits within one run of consecutive ranks.

    ``is_near_end`` flags the points left with a null mean, along with all their neighbours.
    """

    def is_window_within_run(run_ids: np.ndarray, radius: int) -> np.ndarray:
        padded = np.pad(run_ids, radius, constant_values=(-1, -2))
        return padded[: len(run_ids)] == padded[2 * radius :]

    window_size = 2 * N_NEIGHBOURS + 1
    for batch in filter(len, batches):
        table_ids = batch["table_name"].dictionary_encode().indices.to_numpy()
        is_new_run = (np.diff(batch["rank"].to_numpy()) != 1) | (
            np.diff(table_ids) != 0
        )
        run_ids = np.concatenate([[0], is_new_run.cumsum()])
        prefix_sums = np.pad(
            batch["day"].to_numpy(), (N_NEIGHBOURS + 1, N_NEIGHBOURS)
        ).cumsum(dtype=np.int64)
        means = pa.array(
            (prefix_sums[window_size:] - prefix_sums[:-window_size]) / window_size,
            mask=~is_window_within_run(run_ids, N_NEIGHBOURS),
        )
        is_near_boundary = pa.array(~is_window_within_run(run_ids, 2 * N_NEIGHBOURS))
        yield batch.append_column("mean_day", means).append_column(
            "is_near_end", is_near_boundary
        )


def _means_across_runs(points: DataFrame) -> DataFrame:
    """Compute the rolling mean for points with a null ``mean_day`` and return only those points.

    ``points`` must include all their neighbours. Points are partitioned into overlapping blocks,
    with boundary rows replicated, so that no window partition holds an entire table.
    """
    rank = F.col("rank")

    def get_block_id(position: Column) -> Column:
        return F.floor(position / POINTS_PER_BLOCK)

    block_window = Window.partitionBy("table_name", "block")
    rank_window = block_window.orderBy(rank)
    end_totals = F.coalesce(
        F.lead("so_far", N_NEIGHBOURS).over(rank_window),
        F.max("so_far").over(block_window),
    )
    zero_totals = F.struct(
        F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("days")
    )
    preceding_totals = F.coalesce(
        F.lag("so_far", N_NEIGHBOURS + 1).over(rank_window), zero_totals
    )
    running_totals = F.struct(
        F.count("*").over(rank_window).alias("n"),
        F.sum("day").over(rank_window).alias("days"),
    )
    mean_day = F.expr("(last.days - before.days) / (last.n - before.n)")
    block_ids = F.sequence(
        get_block_id(rank - N_NEIGHBOURS), get_block_id(rank + N_NEIGHBOURS)
    )
    return (
        points.withColumn("block", F.explode(block_ids))
        .withColumn("so_far", running_totals)
        .withColumns({"last": end_totals, "before": preceding_totals})
        .filter((F.col("block") == get_block_id(rank)) & F.isnull("mean_day"))
        .select("table_name", "patid", "day", mean_day.alias("mean_day"))
    )
