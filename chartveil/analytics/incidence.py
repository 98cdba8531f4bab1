"""Diagnosis incidence rates based on person-time at risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.clinical import diagnosis_family
from chartveil.functions.values import total
from chartveil.operators.joins import join_derived, union_all
from chartveil.plans.encounters import get_contact_periods
from chartveil.plans.selections import get_attended_encounters, get_coded_diagnoses
from chartveil.sources.extract import Source, open_extract
from chartveil.sources.locations import ScratchSpace

DAYS_IN_1000_YEARS = 365_250
MAX_AGE_BAND = 90
STRATUM_COLUMNS = ("calendar_year", "age_band")


def diagnosis_incidence(
    spark: SparkSession, source: Source, run_in_days: int = 365
) -> DataFrame:
    """Compute annual incidence per 1,000 person-years, by diagnosis family and age band.

    Observation starts ``run_in_days`` after a patient's first encounter, to exclude prevalent
    cases, and ends at their last. Patients are at risk for a diagnosis family until its onset.
    Days at risk are computed as total observed days minus post-onset days, which avoids a cross
    join of patients and diagnosis families.
    """
    extract = open_extract(spark, source)
    scratch = ScratchSpace(spark)
    patients = scratch.keep(
        get_contact_periods(extract)
        .join(extract.table("patient"), "pat_id")
        .select(
            "pat_id",
            F.year("birth_date").alias("birth_year"),
            F.date_add("first_day", run_in_days).alias("first_day"),
            "last_day",
        )
    )
    onsets = scratch.keep(
        get_coded_diagnoses(extract)
        .select("pat_enc_csn_id", diagnosis_family("icd9_code").alias("dx_family"))
        .distinct()
        .join(
            get_attended_encounters(extract, having=["contact_date"]), "pat_enc_csn_id"
        )
        .groupBy("pat_id", "dx_family")
        .agg(F.min("contact_day").alias("onset"))
        .transform(join_derived, patients, "pat_id")
    )
    patient_years = _split_by_year(patients, F.col("first_day"))
    observed_days = patient_years.groupBy(*STRATUM_COLUMNS).agg(
        F.sum("days").alias("days")
    )
    # Strata are bounded by calendar years times eleven age bands, so they fit in a single array.
    strata = observed_days.agg(
        F.collect_list(F.struct(*STRATUM_COLUMNS, "days"))
    ).scalar()
    family_strata = onsets.select("dx_family").distinct().withColumn("strata", strata)

    is_case = (F.col("onset") == F.col("from_day")).cast("bigint")
    onset_adjustments = _split_by_year(onsets, F.greatest("first_day", "onset")).select(
        "dx_family",
        *STRATUM_COLUMNS,
        is_case.alias("n_cases"),
        (is_case - F.col("days")).alias("days"),
    )
    rate = F.try_divide(DAYS_IN_1000_YEARS * F.col("n_cases"), "days_at_risk")
    return (
        union_all(
            [family_strata.select("dx_family", F.inline("strata")), onset_adjustments]
        )
        .groupBy("dx_family", *STRATUM_COLUMNS)
        .agg(total("n_cases").alias("n_cases"), F.sum("days").alias("days_at_risk"))
        .withColumn("rate", rate)
    )


def _split_by_year(patients: DataFrame, start: Column) -> DataFrame:
    """Explode ``[start, last_day]`` into one row per calendar year, with its length in ``days``."""
    year = F.col("calendar_year")
    age = year - F.col("birth_year")
    from_day = F.greatest(start, F.make_date(year, F.lit(1), F.lit(1)))
    to_day = F.least("last_day", F.make_date(year, F.lit(12), F.lit(31)))
    return (
        patients.filter(start <= F.col("last_day"))
        .withColumn(
            "calendar_year", F.explode(F.sequence(F.year(start), F.year("last_day")))
        )
        .withColumns(
            {
                "age_band": F.when(
                    age >= 0, F.least(age - age % 10, F.lit(MAX_AGE_BAND))
                ),
                "from_day": from_day,
                "days": F.datediff(to_day, from_day) + 1,
            }
        )
    )
