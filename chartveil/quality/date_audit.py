"""Audit released dates against the source data to detect leaked or incorrectly shifted dates."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.errors import TargetError
from chartveil.functions.checksums import row_checksum
from chartveil.functions.dates import day_of, shift_day
from chartveil.functions.values import total
from chartveil.operators.joins import join_null_safe, union_all
from chartveil.operators.numbering import Materializer
from chartveil.plans.identities import Pseudonyms
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.plans.recipes import DEFAULT_POLICY, ContentBuilder, Policy
from chartveil.release.pipeline import Release, open_release, require_tables
from chartveil.session import run_concurrently
from chartveil.sources.extract import Extract, Source
from chartveil.sources.locations import Location, PathLike, ScratchSpace
from chartveil.sources.schemas import create_literal_df
from chartveil.sources.tables import read_manifest

COLUMN_LIST_SCHEMA = {
    "column_no": "int",
    "table_name": "string",
    "column_name": "string",
}
DATE_TYPES = ("date", "timestamp_ntz")

# Dates sharing these keys are distinguishable only by day. other_values hashes the non-date columns.
MATCH_KEYS = ("column_no", "patid", "other_values")


def release_date_audit(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Verify that every date is shifted by its patient's offset before a release is shared.

    Missing tables are written first. See ``audit_date_shifts`` for the output.
    """
    release = open_release(spark, source, workspace)
    release.run()
    return audit_release(release.extract, release.target, release.vault.folder)


def audit_release(extract: Extract, target: PathLike, vault: PathLike) -> DataFrame:
    """Audit the completed tables under ``target``, which were built with ``vault``."""
    require_tables(Location(extract.spark, target))
    release = Release(extract, target, vault)
    manifest = read_manifest(release.target)
    if manifest.get("extract") not in (None, extract.identity()):
        raise TargetError(f"{target} was made from another extract.")
    policy = Policy(
        **{
            field.name: manifest.get(field.name, field.default)
            for field in fields(Policy)
        }
    )
    tables = {name: release.table(name).read() for name in release.finished()}
    return audit_date_shifts(tables, extract, release.vault.read(), policy)


def audit_date_shifts(
    released_tables: Mapping[str, DataFrame],
    extract: Extract,
    ids: Pseudonyms,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reconcile every date in ``released_tables`` against the source data.

    Original dates are obtained by rebuilding the tables with a zero offset. Rows are matched on
    all non-date values, and each original date matches at most one released date. A released date
    is correct if it is shifted by the patient's offset, and unshifted if it equals the original.

    The result has one row per table and date column, with counts of correct dates, unshifted dates,
    all other dates, patients with an incorrect date, and dates missing from the release.
    """
    # The plans only pass patid through, so pack the offset into it to avoid an extra join.
    zero_offset_columns = {
        "patid": F.struct("patid", "date_shift"),
        "date_shift": F.lit(0),
    }
    unshifted_ids = ids._replace(patients=ids.patients.withColumns(zero_offset_columns))
    keep = ScratchSpace(extract.spark).keep
    builder = ContentBuilder(extract, unshifted_ids, policy, keep)
    column_entries, audit_tasks = [], []
    for name, df in released_tables.items():
        model = RESEARCH_TABLES[name]
        columns = [column for column in model.content if column in df.columns]
        date_columns = [
            column for column in columns if model.schema[column] in DATE_TYPES
        ]
        other_columns = [column for column in columns if column not in date_columns]
        original = builder.of(name).select(
            "patid.*", *(column for column in columns if column != "patid")
        )
        audit_tasks.append(
            partial(
                _audit_table,
                df,
                original,
                date_columns,
                other_columns,
                len(column_entries),
                keep,
            )
        )
        column_entries += [
            (i, name, column)
            for i, column in enumerate(date_columns, len(column_entries))
        ]

    column_lookup = create_literal_df(extract.spark, COLUMN_LIST_SCHEMA, column_entries)
    results = union_all(
        run_concurrently(extract.spark, operator.call, audit_tasks, at_once=8)
    )
    affected_patid = F.when(F.col("n_correct") < F.col("n_found"), F.col("patid"))
    counts = (
        union_all([results, column_lookup])
        .groupBy("column_no")
        .agg(
            total("n_found").alias("n_values"),
            total("n_correct").alias("n_correct"),
            total(F.col("n_explained") - F.col("n_correct")).alias("n_unshifted"),
            total(F.col("n_found") - F.col("n_explained")).alias("n_other_offset"),
            F.count_distinct(affected_patid).alias("n_patients_affected"),
            total("n_missing").alias("n_missing"),
        )
    )
    return column_lookup.join(counts, "column_no").drop("column_no")


def _audit_table(
    found: DataFrame,
    true: DataFrame,
    dates: Sequence[str],
    others: Sequence[str],
    first_no: int,
    keep: Materializer,
) -> DataFrame:
    """Audit a table's dates like ``_judge``, but shuffle dates only for patients with a mismatch.

    A patient's dates are all correct if their released and shifted original rows share a checksum.
    """
    actual_checksum = row_checksum(*others, *map(day_of, dates))
    expected_checksum = row_checksum(*others, *map(shift_day, dates))
    checksum_dfs = (
        found.select("patid", *dates, actual_checksum.alias("checksum")),
        true.select("patid", (-expected_checksum).alias("checksum")),
    )
    by_patient = keep(
        union_all(checksum_dfs)
        .groupBy("patid")
        .agg(
            (F.sum("checksum") == 0).alias("agrees"),
            F.array(*map(F.count, dates)).alias("n"),
        )
    )
    matched_counts = (
        by_patient.filter("agrees")
        .select("patid", F.posexplode("n").alias("column_no", "n_found"))
        .withColumn("column_no", F.col("column_no") + first_no)
        .withColumns(dict.fromkeys(("n_correct", "n_explained"), F.col("n_found")))
        .withColumn("n_missing", F.lit(0))
    )
    mismatched_ids = by_patient.filter("NOT agrees").select("patid")
    if mismatched_ids.isEmpty():
        return matched_counts
    mismatched_dfs = (
        join_null_safe(df, mismatched_ids, ["patid"], "left_semi")
        for df in (found, true)
    )
    unpivoted_dfs = (_days(df, dates, others, first_no) for df in mismatched_dfs)
    return union_all([matched_counts, _judge(*unpivoted_dfs)])


def _days(
    df: DataFrame, dates: Sequence[str], others: Sequence[str], first_no: int
) -> DataFrame:
    """Unpivot the ``dates`` columns to one row per non-null date, tagged with its column number."""
    date_structs = (
        F.struct(F.lit(column_no).alias("column_no"), day_of(column).alias("day"))
        for column_no, column in enumerate(dates, first_no)
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    other_values = F.xxhash64(*others, *map(F.isnull, others)).alias("other_values")
    return df.select("*", other_values, F.inline(F.array(*date_structs))).filter(
        F.isnotnull("day")
    )


def _judge(found: DataFrame, true: DataFrame) -> DataFrame:
    """Compare actual and expected date counts per day within each ``MATCH_KEYS`` group."""
    candidate_days = F.array(
        F.struct("day", F.lit("true").alias("kind")),
        F.struct(shift_day("day").alias("day"), F.lit("due").alias("kind")),
    )
    candidates = true.select(*MATCH_KEYS, F.inline(candidate_days))
    kinds = ("found", "true", "due")
    n_found, n_original, n_expected = map(F.col, kinds)

    def count_matches(limit: Column, available: Column = n_found) -> Column:
        return F.sum(F.least(available, limit))

    # One row's original day may equal another's shifted day. Classify it by the group's majority.
    n_correct = F.when(
        count_matches(n_original) > count_matches(n_expected),
        count_matches(n_expected, n_found - F.least(n_found, n_original)),
    ).otherwise(count_matches(n_expected))
    return (
        union_all([found.withColumn("kind", F.lit("found")), candidates])
        .groupBy(*MATCH_KEYS, "day")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
        .groupBy(*MATCH_KEYS)
        .agg(
            F.sum(n_found).alias("n_found"),
            n_correct.alias("n_correct"),
            count_matches(n_expected + n_original).alias("n_explained"),
            F.greatest(F.sum(n_expected - n_found), F.lit(0)).alias("n_missing"),
        )
    )
