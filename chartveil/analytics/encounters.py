"""Encounter analytics: timelines, enrollment spells, readmissions, volume and survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.functions.dates import day_of, days_between
from chartveil.functions.values import is_true
from chartveil.operators.intervals import merge_intervals
from chartveil.operators.joins import union_all
from chartveil.operators.numbering import number_rows
from chartveil.operators.ranking import top_n_per_group
from chartveil.plans.encounters import get_contact_periods
from chartveil.plans.lookups import with_encounter_type, with_sex
from chartveil.plans.selections import (
    get_attended_encounters,
    get_releasable_encounters,
    get_lab_orders,
    of_registered_patients,
)
from chartveil.sources.extract import Source, open_extract
from chartveil.sources.locations import ScratchSpace

# Encounter types that count as admissions: inpatient and emergency-to-inpatient.
ADMISSION_TYPES = ("IP", "EI")
READMISSION_DAYS = 30
DAYS_PER_YEAR = 365

# An encounter is late-arriving if it is loaded more than this many days after its contact date.
LATE_ENCOUNTER_DAYS = 30


def patient_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Build each patient's ordered timeline of encounters, lab orders and prescriptions.

    Days are relative to the patient's first event, so date shifting does not affect them. Events
    are sorted and numbered globally to avoid skew: even one patient's events on a single
    high-volume day can be distributed across many tasks.
    """
    extract = open_extract(spark, source)
    encounters = get_attended_encounters(extract)
    order_events = union_all(
        [
            _select_events(
                get_lab_orders(extract), "lab_order", "order_proc_id", "ordering_date"
            ),
            _select_events(
                extract.table("order_med"),
                "prescription",
                "order_med_id",
                "ordering_date",
            ),
        ]
    ).join(encounters.select("pat_enc_csn_id", "pat_id"), "pat_enc_csn_id")
    encounter_events = _select_events(
        encounters, "encounter", "pat_enc_csn_id", "contact_date", owner="pat_id"
    )
    sorted_events = (
        union_all([encounter_events, order_events])
        .orderBy("pat_id", "happened_at", "event_kind", "event_id")
        .select("pat_id", "event_kind", "event_id", day_of("happened_at").alias("day"))
    )
    events = number_rows(sorted_events, "place", 0, ScratchSpace(spark).keep).rows

    patient_window = Window.partitionBy("pat_id").orderBy("day")
    patient_days = (
        events.groupBy("pat_id", "day")
        .agg(F.min("place").alias("first_of_day"))
        .withColumns(
            {
                "first_of_patient": F.first("first_of_day").over(patient_window),
                "day_no": F.datediff("day", F.first("day").over(patient_window)),
                "gap": F.datediff("day", F.lag("day").over(patient_window)),
            }
        )
        .transform(of_registered_patients, extract)
    )
    is_first_of_day = F.col("place") == F.col("first_of_day")
    return events.join(patient_days, ["pat_id", "day"]).select(
        "pat_id",
        "event_kind",
        "event_id",
        (F.col("place") - F.col("first_of_patient") + 1).alias("event_no"),
        "day_no",
        F.when(is_first_of_day, F.col("gap")).otherwise(0).alias("days_since_previous"),
    )


def _select_events(
    df: DataFrame,
    event_kind: str,
    id_col: str,
    timestamp_col: str,
    owner: str = "pat_enc_csn_id",
) -> DataFrame:
    return df.filter(F.isnotnull(timestamp_col)).select(
        owner,
        F.lit(event_kind).alias("event_kind"),
        F.col(id_col).alias("event_id"),
        F.col(timestamp_col).alias("happened_at"),
    )


def enrollment_spells(
    spark: SparkSession, source: Source, max_gap_days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Sessionize each patient's encounters into spells, splitting on gaps over ``max_gap_days``."""
    extract = open_extract(spark, source)
    encounters = get_attended_encounters(extract, having=["contact_date"])
    day = F.col("contact_day")
    return (
        merge_intervals(encounters, ["pat_id"], day, day, max_gap_days)
        .withColumnsRenamed({"period_no": "spell_no", "n_rows": "n_encounters"})
        .transform(of_registered_patients, extract)
    )


def readmissions_30_day(spark: SparkSession, source: Source) -> DataFrame:
    """Flag hospital admissions that are followed by a readmission within 30 days.

    The source has no discharge date, so intervals are measured between admission dates. Same-day
    admissions count as neither readmissions nor prior admissions of each other. ``n_prior_year``
    is the number of admissions in the preceding 365 days.
    """
    extract = open_extract(spark, source)
    admissions = (
        with_encounter_type(
            get_attended_encounters(extract, having=["contact_date"]), extract
        )
        .filter(F.col("enc_type").isin(*ADMISSION_TYPES))
        .select("pat_enc_csn_id", "pat_id", F.col("contact_day").alias("admit_day"))
    )
    patient_window = Window.partitionBy("pat_id").orderBy("day_number")
    prior_year_window = patient_window.rangeBetween(-DAYS_PER_YEAR, -1)
    admission_days = (
        admissions.groupBy("pat_id", "admit_day")
        .count()
        .withColumn("day_number", F.unix_date("admit_day"))
        .select(
            "pat_id",
            "admit_day",
            F.datediff(F.lead("admit_day").over(patient_window), "admit_day").alias(
                "days_to_next"
            ),
            F.coalesce(F.sum("count").over(prior_year_window), F.lit(0)).alias(
                "n_prior_year"
            ),
        )
        .transform(of_registered_patients, extract)
    )
    is_readmitted = is_true(F.col("days_to_next") <= READMISSION_DAYS)
    return admissions.join(admission_days, ["pat_id", "admit_day"]).select(
        *admissions.columns,
        "days_to_next",
        is_readmitted.alias("readmitted"),
        "n_prior_year",
    )


def encounter_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count encounters, patients and late arrivals by type and month, to detect gaps in the feed.

    Missing months between each encounter type's first and last month are filled with zero counts.
    """
    extract = open_extract(spark, source)
    is_late = days_between("contact_date", "loaded_at") > LATE_ENCOUNTER_DAYS
    agg_exprs = {
        "n_encounters": F.count("*"),
        "n_patients": F.count_distinct("pat_id"),
        "n_late": F.count_if(is_late),
    }
    type_window = Window.partitionBy("enc_type").orderBy("month_start")
    months_to_next = F.months_between(
        F.lead("month_start").over(type_window), "month_start"
    )
    has_encounters = F.col("months_on") == 0
    return (
        with_encounter_type(
            get_releasable_encounters(extract, having=["contact_date"]), extract, "NI"
        )
        .groupBy("enc_type", F.trunc("contact_day", "month").alias("month_start"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn(
            "n_empty_months", F.coalesce(months_to_next.cast("int") - 1, F.lit(0))
        )
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), "n_empty_months")))
        .select(
            "enc_type",
            F.add_months("month_start", "months_on").alias("month_start"),
            *(
                F.when(has_encounters, F.col(name)).otherwise(0).alias(name)
                for name in agg_exprs
            ),
        )
        .withColumn(
            "month_change",
            F.col("n_encounters") - F.lag("n_encounters").over(type_window),
        )
    )


def survival_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Kaplan-Meier survival curves by sex, measured from first contact.

    Patients without a death date are censored at their last contact. Returns one row per sex and
    follow-up day with at least one death.
    """
    extract = open_extract(spark, source)
    follow_up_end = F.coalesce(day_of("death_date"), "last_day")
    sex_window = Window.partitionBy("sex")
    conditional_survival = 1 - F.col("n_deaths") / F.col("n_at_risk")
    return (
        get_contact_periods(extract)
        .join(with_sex(extract.table("patient"), extract), "pat_id")
        .groupBy("sex", F.datediff(follow_up_end, "first_day").alias("day_no"))
        .agg(F.count("*").alias("n_ending"), F.count("death_date").alias("n_deaths"))
        .filter(F.col("day_no") >= 0)
        .withColumn(
            "n_at_risk", F.sum("n_ending").over(sex_window.orderBy(F.desc("day_no")))
        )
        .filter(F.col("n_deaths") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(sex_window.orderBy("day_no")),
        )
        .select("sex", "day_no", "n_at_risk", "n_deaths", "survival")
    )


def chart_review_sample(
    spark: SparkSession, source: Source, per_type: int = 50, seed: int = 0
) -> DataFrame:
    """Randomly sample encounters, stratified by type, to validate a release by chart review.

    The sample is reproducible because it depends only on ``seed`` and the encounter IDs. Each
    sampled encounter represents ``sampling_weight`` encounters of its type.
    """
    extract = open_extract(spark, source)
    encounters = with_encounter_type(get_releasable_encounters(extract), extract, "NI")
    hash_order = [F.xxhash64(F.lit(seed), "pat_enc_csn_id"), "pat_enc_csn_id"]
    type_counts = encounters.groupBy("enc_type").agg(
        F.count("pat_enc_csn_id").alias("n_encounters")
    )
    weight = F.col("n_encounters") / F.least("n_encounters", F.lit(per_type))
    return (
        top_n_per_group(encounters, ["enc_type"], hash_order, per_type, "sample_no")
        .join(type_counts, "enc_type")
        .select("enc_type", "sample_no", "pat_enc_csn_id", "pat_id", "n_encounters")
        .withColumn("sampling_weight", weight)
    )
