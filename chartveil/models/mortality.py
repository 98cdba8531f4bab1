"""Two-year patient mortality risk model."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.clinical import diagnosis_family
from chartveil.functions.dates import day_of, days_between
from chartveil.functions.values import is_true
from chartveil.models.training import (
    hash_bucket,
    training_rows,
    with_counts,
    with_features,
)
from chartveil.plans.selections import get_attended_encounters, get_coded_diagnoses
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import ScratchSpace

# Length of both the prediction horizon and the feature lookback window.
HORIZON_MONTHS = 24

FAMILY_BUCKETS = 4096
SEX_BUCKETS = 64

# Standard deviation of the prior on each coefficient. Limits overfitting on rare diagnoses.
PRIOR_STDDEV = 0.2

# Further digits are nondeterministic, as they depend on the order in which training tasks finish.
RISK_DIGITS = 5

# Values outside these ranges are treated as placeholders or data entry errors.
PLAUSIBLE_RANGES = {"age": (0, 110), "bmi": (10, 80), "bp_systolic": (50, 260)}
VITALS = ("bmi", "bp_systolic")


def mortality_risk(spark: SparkSession, source: Source, year: int = 2022) -> DataFrame:
    """Estimate each patient's two-year mortality risk from the start of ``year``.

    Intended for risk adjustment in studies. A logistic regression is trained on the cohort as of
    two years earlier, using age, sex, diagnoses, vitals and utilization. Data from ``year`` onward
    does not leak into ``risk``; ``died`` is the observed outcome.
    """
    extract = open_extract(spark, source)
    patients = _build_cohort(extract, date(year, 1, 1))
    with ScratchSpace(spark) as scratch:
        train_df = scratch.keep(
            _build_cohort(extract, date(year - HORIZON_MONTHS // 12, 1, 1))
        )
        n_patients, n_deaths = train_df.agg(F.count("*"), F.count_if("died")).first()
        model = _fit(train_df, n_patients) if 0 < n_deaths < n_patients else None
    if model:
        patients = model.transform(patients)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit((n_deaths + 0.5) / (n_patients + 1))
    return patients.select("pat_id", F.round(risk, RISK_DIGITS).alias("risk"), "died")


def _fit(train_df: DataFrame, n_patients: int) -> LogisticRegressionModel:
    """Fit on all features. L2 regularization shrinks the coefficients of rarer diagnoses more."""
    estimator = LogisticRegression(
        regParam=1 / (n_patients * PRIOR_STDDEV**2), standardization=False, tol=1e-4
    )
    labeled_df = train_df.withColumn("label", F.col("died").cast("double"))
    with training_rows(labeled_df, "pat_id", n_patients) as cached_df:
        return estimator.fit(cached_df)


def _build_cohort(extract: Extract, index_date: date) -> DataFrame:
    """Build features and outcomes for the patients alive on ``index_date``.

    Only patients with a birth date and a prior encounter are included.
    """
    prior_encounters = get_attended_encounters(extract).filter(
        F.col("contact_day") < index_date
    )
    is_recent = F.col("contact_day") >= F.add_months(F.lit(index_date), -HORIZON_MONTHS)
    # Decimal sums are order-independent, which keeps training reproducible.
    vitals = {
        name: F.when(is_recent, _null_if_implausible(name)).cast("decimal(5,2)")
        for name in VITALS
    }
    encounter_stats = prior_encounters.groupBy("pat_id").agg(
        F.count_if(is_recent).alias("n_recent"),
        *(F.avg(value).alias(name) for name, value in vitals.items()),
    )
    family_bucket = hash_bucket(diagnosis_family("icd9_code"), FAMILY_BUCKETS)
    diagnosis_families = (
        get_coded_diagnoses(extract)
        .join(prior_encounters.filter(is_recent), "pat_enc_csn_id")
        .groupBy("pat_id")
        .agg(F.collect_set(family_bucket).alias("families"))
    )
    death_date = day_of("death_date")
    patients = (
        extract.table("patient", having=["birth_date"])
        .filter(death_date.isNull() | (death_date >= index_date))
        .join(encounter_stats, "pat_id")
        .join(diagnosis_families, "pat_id", "left")
        .withColumns(
            {
                "age": days_between("birth_date", F.lit(index_date)) / 365.25,
                "families": F.coalesce("families", F.array()),
                "died": is_true(
                    death_date < F.add_months(F.lit(index_date), HORIZON_MONTHS)
                ),
            }
        )
    )
    return (
        patients.transform(with_counts, F.col("families"), "diagnosed", FAMILY_BUCKETS)
        .transform(
            with_counts, F.array(hash_bucket("sex_c", SEX_BUCKETS)), "sex", SEX_BUCKETS
        )
        .transform(with_features, _risk_factors(), "diagnosed", "sex")
        .select("pat_id", "died", "features")
    )


def _risk_factors() -> dict[str, Column]:
    """Return numeric features, centering age and vitals so that nulls impute to typical values."""
    return {
        "age": (_null_if_implausible("age") - 50) / 3,
        "age_unknown": _null_if_implausible("age").isNull(),
        "bmi": (F.col("bmi") - 26) / 10,
        "pressure": (F.col("bp_systolic") - 120) / 30,
        "visits": F.log1p("n_recent"),
        "families": F.log1p(F.size("families")),
    }


def _null_if_implausible(column: str) -> Column:
    return F.when(F.col(column).between(*PLAUSIBLE_RANGES[column]), F.col(column))
