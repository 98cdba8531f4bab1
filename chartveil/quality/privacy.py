"""Re-identification risk, demographic generalization and small-cell suppression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.functions.demographics import hispanic_code
from chartveil.functions.values import map_values
from chartveil.operators.joins import join_null_safe
from chartveil.plans.lookups import get_category_lookup, with_encounter_type, with_sex
from chartveil.plans.model import MIN_PUBLISHED_COUNT
from chartveil.plans.selections import get_attended_encounters
from chartveil.sources.extract import Source, open_extract
from chartveil.sources.locations import ScratchSpace

# Generalization levels from finest to coarsest: (birth year band width, retained columns).
GENERALIZATIONS = (
    (1, ("sex", "hispanic")),
    (5, ("sex", "hispanic")),
    (20, ("sex", "hispanic")),
    (20, ("sex",)),
)

COUNT_KEYS = ("contact_year", "enc_type", "sex")


def reidentification_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Measure k-anonymity over birth year, sex, ethnicity, races and vital status.

    Patients who match on all five quasi-identifiers form a group. Returns one row per group size
    ``k``, with the cumulative share of patients in groups of that size or smaller.
    """
    races = F.array_sort(F.array_distinct(F.array_compact("patient_race_c")))
    group_sizes = (
        open_extract(spark, source)
        .table("patient")
        .groupBy(
            F.year("birth_date"),
            "sex_c",
            "ethnic_group_c",
            F.coalesce(races, F.array()),
            F.isnotnull("death_date"),
        )
        .agg(F.count("*").alias("k"))
    )
    # n patients yield fewer than sqrt(2n) distinct group sizes, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("k")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    patient_count = F.sum("n_patients")
    return (
        group_sizes.groupBy("k")
        .agg(F.count("*").alias("n_groups"), F.sum("k").alias("n_patients"))
        .withColumn(
            "cumulative_share",
            patient_count.over(cumulative_window) / patient_count.over(total_window),
        )
    )


def generalized_demographics(
    spark: SparkSession, source: Source, min_patients: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Generalize birth year, sex and ethnicity only as far as needed for k-anonymity.

    Each patient is assigned the first ``level`` of ``GENERALIZATIONS`` at which their group has at
    least ``min_patients`` still unassigned. All attributes are suppressed for those who remain.
    """
    extract = open_extract(spark, source)
    ethnic_groups = get_category_lookup(extract, "ethnic_group").select(
        "ethnic_group_c", hispanic_code("code_name").alias("hispanic")
    )
    quasi_identifiers = ["born", "sex", "hispanic"]
    patients = (
        with_sex(extract.table("patient"), extract)
        .join(
            extract.broadcast_if_small("zc_category", ethnic_groups),
            "ethnic_group_c",
            "left",
        )
        .fillna({"hispanic": "NI"})
        .withColumn("born", F.year("birth_date"))
    )
    # Aggregate to one row per birth year, sex and ethnicity to bound window and broadcast sizes.
    groups = (
        patients.groupBy(*quasi_identifiers)
        .count()
        .withColumn("level", F.lit(len(GENERALIZATIONS)))
    )
    level_exprs = {
        level: _generalize_demographics(*spec)
        for level, spec in enumerate(GENERALIZATIONS)
    }
    for level, level_expr in level_exprs.items():
        group_size = F.sum("count").over(Window.partitionBy("level", level_expr))
        groups = groups.withColumn(
            "level", F.least("level", F.when(group_size >= min_patients, level))
        )
    generalized = F.broadcast(
        groups.withColumn("shown", map_values("level", level_exprs))
    )
    return join_null_safe(patients, generalized, quasi_identifiers, "inner").select(
        "pat_id", "level", "shown.*"
    )


def _generalize_demographics(
    band_years: int, retained_columns: tuple[str, ...]
) -> Column:
    band_start = F.col("born") - F.pmod("born", F.lit(band_years))
    codes = (
        F.when(F.lit(name in retained_columns), F.col(name)).alias(name)
        for name in ("sex", "hispanic")
    )
    return F.struct(
        band_start.alias("born_from"),
        (band_start + band_years - 1).alias("born_to"),
        *codes,
    )


def population_counts_suppressed(
    spark: SparkSession, source: Source, min_patients: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Count patients and encounters by year, encounter type and sex, suppressing small cells.

    Subtotals show ALL in the rolled-up columns and count each patient once. Complementary
    suppression is applied until no individual suppressed cell can be derived from a subtotal.
    """
    extract = open_extract(spark, source)
    dimensions = ("contact_year", "enc_type")
    grouping_sets = [
        ["sex", *columns]
        for columns in (dimensions, dimensions[:1], dimensions[1:], ())
    ]
    counts_by_sex = (
        get_attended_encounters(extract, having=["contact_date"])
        .transform(with_encounter_type, extract, "NI")
        .groupBy("pat_id", F.year("contact_date").alias("contact_year"), "enc_type")
        .count()
        .join(with_sex(extract.table("patient"), extract), "pat_id")
        .groupingSets(grouping_sets, "sex", *dimensions)
        .agg(
            F.count_distinct("pat_id").alias("n_patients"),
            F.sum("count").alias("n_encounters"),
        )
    )
    # Each patient has one sex value, so distinct patient counts are additive across it.
    cells = (
        counts_by_sex.withColumn("sex", F.explode(F.array("sex", F.lit("ALL"))))
        .groupBy("contact_year", "enc_type", "sex")
        .agg(
            F.sum("n_patients").alias("n_patients"),
            F.sum("n_encounters").alias("n_encounters"),
        )
    )
    labelled = cells.withColumns(
        {
            "contact_year": F.coalesce(
                F.col("contact_year").cast("string"), F.lit("ALL")
            ),
            "enc_type": F.coalesce("enc_type", F.lit("ALL")),
            "suppressed": F.col("n_patients") < min_patients,
        }
    )
    count_columns = ("n_patients", "n_encounters")
    masked_counts = (
        F.when(~F.col("suppressed"), F.col(name)).alias(name) for name in count_columns
    )
    return _apply_complementary_suppression(labelled, ScratchSpace(spark)).select(
        *COUNT_KEYS, *masked_counts, "suppressed"
    )


def _apply_complementary_suppression(
    cells: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Suppress the smallest remaining cell in each subtotal group with exactly one suppressed cell.

    Repeats until no further cells need suppressing along any dimension.
    """
    should_suppress = F.lit(False)
    for dimension in COUNT_KEYS:
        subtotal_window = Window.partitionBy(
            *(key for key in COUNT_KEYS if key != dimension)
        )
        candidate_window = subtotal_window.orderBy(
            "suppressed", "n_patients", F.col(dimension) == "ALL", dimension
        )
        has_single_suppressed = F.count_if("suppressed").over(subtotal_window) == 1
        should_suppress |= has_single_suppressed & (
            F.row_number().over(candidate_window) == 1
        )
    while True:
        flagged = cells.withColumn("is_next", should_suppress & ~F.col("suppressed"))
        cells = scratch.keep(
            flagged.withColumn("suppressed", F.expr("suppressed OR is_next"))
        )
        if cells.filter("is_next").isEmpty():
            return cells
