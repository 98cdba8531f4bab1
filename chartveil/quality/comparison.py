"""Compare a release with the previous release."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError
from chartveil.functions.checksums import row_checksum
from chartveil.functions.values import total
from chartveil.operators.joins import broadcast_ids_if_small, join_null_safe, union_all
from chartveil.operators.numbering import Materializer
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.release.backfills import DEFAULT_CUTOFF
from chartveil.release.crosswalks import RELEASE_FOLDER, VAULT_FOLDER
from chartveil.release.pipeline import Release, require_tables
from chartveil.session import run_concurrently
from chartveil.sources.extract import Source, open_extract
from chartveil.sources.locations import Location, PathLike, ScratchSpace, open_workspace
from chartveil.sources.schemas import TIMESTAMPED_TABLES
from chartveil.sources.tables import Table, ensure_manifest, read_manifest


def release_comparison(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Count the rows and patients retained, removed and added since an earlier release.

    The earlier release is built from rows loaded before ``cutoff``. Both releases share one vault
    and are written to the workspace if missing. See ``compare_releases`` for the output.
    """
    extract = open_extract(spark, source)
    folder = open_workspace(spark, workspace, "comparison")
    earlier = folder / "earlier_release"
    later = folder / RELEASE_FOLDER
    earlier_extract, _ = extract.split_at(cutoff, *TIMESTAMPED_TABLES)
    ensure_manifest(folder, {"cutoff": cutoff})
    Release(earlier_extract, earlier, folder / VAULT_FOLDER).run()
    Release(extract, later, folder / VAULT_FOLDER).run()
    return compare_releases(earlier, later)


def compare_releases(earlier: Location, later: Location) -> DataFrame:
    """Summarize the row and patient differences between two releases.

    Both must have been built with the same vault. The result has one row per table present in
    both, with counts of rows and patients kept, lost and gained.
    Row numbers are ignored, and a changed row counts as both lost and gained.
    """
    require_tables(earlier)
    require_tables(later)
    if read_manifest(earlier).get("vault") != read_manifest(later).get("vault"):
        raise ConfigurationError(
            "Releases from different vaults share no pseudonyms to compare."
        )
    common_tables = set(earlier.finished_names()).intersection(later.finished_names())
    table_names = [name for name in RESEARCH_TABLES if name in common_tables]
    if not table_names:
        raise ConfigurationError(
            f"{earlier} and {later} have no research table in common."
        )
    compare = partial(_compare_table, earlier, later, ScratchSpace(later.spark).keep)
    return union_all(run_concurrently(later.spark, compare, table_names, at_once=8))


def _compare_table(
    earlier: Location, later: Location, keep: Materializer, name: str
) -> DataFrame:
    model = RESEARCH_TABLES[name]
    combined = union_all(
        Table(release / name, model.schema)
        .read()
        .withColumn("is_later", F.lit(is_later))
        for release, is_later in ((earlier, False), (later, True))
    )
    return (
        _count_matching_rows(combined, model.content, keep)
        .groupBy("patid")
        .agg(
            F.sum("before").alias("before"),
            F.sum("after").alias("after"),
            F.sum(F.least("before", "after")).alias("kept"),
        )
        .agg(
            F.lit(name).alias("table_name"),
            total("kept").alias("n_rows_kept"),
            total(F.col("before") - F.col("kept")).alias("n_rows_lost"),
            total(F.col("after") - F.col("kept")).alias("n_rows_gained"),
            F.count_if(F.least("before", "after") > 0).alias("n_patients_kept"),
            F.count_if(F.col("after") == 0).alias("n_patients_lost"),
            F.count_if(F.col("before") == 0).alias("n_patients_gained"),
        )
    )


def _count_matching_rows(
    combined: DataFrame, columns: list[str], keep: Materializer
) -> DataFrame:
    """Count rows ``before`` and ``after`` per group; the smaller count is the number retained.

    An encounter forms a single group if it is in only one release or its checksum matches in both.
    Only the remaining encounters are shuffled and compared row by row.
    """
    keys = [name for name in ("patid", "encounterid") if name in columns]
    before, after = F.col("before"), F.col("after")
    counts = F.count_if(~F.col("is_later")).alias("before"), F.count_if(
        "is_later"
    ).alias("after")
    checksum = row_checksum(*columns)
    checksum_differs = (
        F.sum(F.when(F.col("is_later"), checksum).otherwise(-checksum)) != 0
    )
    groups = keep(
        combined.groupBy(keys).agg(*counts, checksum_differs.alias("differs"))
    )

    is_changed = (F.col("differs") | (before != after)) & (F.least(before, after) > 0)
    changed_keys = groups.filter(is_changed).select(keys)
    if not (n_changed := changed_keys.count()):
        return groups
    rows = join_null_safe(
        combined, broadcast_ids_if_small(changed_keys, n_changed), keys, "left_semi"
    )
    return union_all([groups.filter(~is_changed), rows.groupBy(columns).agg(*counts)])
