"""Validate a raw extract and stage a cleaned copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.values import total
from chartveil.operators.distinct import count_row_occurrences
from chartveil.operators.joins import union_all
from chartveil.session import run_concurrently
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import Location, PathLike, open_workspace
from chartveil.sources.schemas import SOURCE_TABLES, get_text_columns
from chartveil.sources.tables import Table, ensure_manifest


def stage(extract: Extract, staging_dir: Location) -> Extract:
    """Validate schemas and IDs, then write and return a copy with empty strings converted to null."""
    extract.check(list(SOURCE_TABLES))
    ensure_manifest(staging_dir, {"extract": extract.identity()})

    def stage_table(name: str) -> None:
        Table(staging_dir / f"{name}.parquet", SOURCE_TABLES[name]).publish(
            extract.table(name)
        )

    run_concurrently(extract.spark, stage_table, SOURCE_TABLES)
    return Extract(extract.spark, staging_dir)


def stage_extract(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Validate and stage an extract, so that invalid input fails before any release.

    Other jobs can read the workspace as an extract. Returns one row per table with the counts of
    staged rows, distinct rows and empty strings converted to null.
    """
    raw = open_extract(spark, source)
    staged = stage(raw, open_workspace(spark, workspace, "staged"))
    metric_dfs = [_count_rows(staged, name) for name in SOURCE_TABLES]
    metric_dfs += [
        _count_empty_strings(raw, name)
        for name in SOURCE_TABLES
        if get_text_columns(name)
    ]
    totals = (
        total(name).alias(name)
        for name in ("n_rows", "n_distinct_rows", "n_empty_texts")
    )
    return union_all(metric_dfs).groupBy("table_name").agg(*totals)


def _count_rows(extract: Extract, name: str) -> DataFrame:
    return count_row_occurrences(extract.stored(name)).agg(
        F.lit(name).alias("table_name"),
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_distinct_rows"),
    )


def _count_empty_strings(extract: Extract, name: str) -> DataFrame:
    n_empty = sum(F.count_if(F.col(column) == "") for column in get_text_columns(name))
    return extract.stored(name).agg(
        F.lit(name).alias("table_name"), n_empty.alias("n_empty_texts")
    )
