"""Diagnosis frequency and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.clinical import diagnosis_family
from chartveil.operators.cooccurrence import count_shared_baskets
from chartveil.operators.ranking import top_n_per_group
from chartveil.plans.lookups import with_encounter_type
from chartveil.plans.model import MIN_PUBLISHED_COUNT
from chartveil.plans.selections import get_coded_diagnoses, get_releasable_encounters
from chartveil.sources.extract import Source, open_extract
from chartveil.sources.locations import ScratchSpace

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14


def top_diagnoses(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return the top diagnoses per encounter type, ranked by distinct patient count.

    The denominator of ``patient_share`` is all patients with an encounter of that type, including
    those without a diagnosis.
    """
    extract = open_extract(spark, source)
    encounters = with_encounter_type(get_releasable_encounters(extract), extract, "NI")
    patient_totals = encounters.groupBy("enc_type").agg(
        F.count_distinct("pat_id").alias("n_seen")
    )
    dx_counts = (
        get_coded_diagnoses(extract)
        .distinct()
        .join(encounters, "pat_enc_csn_id")
        .groupBy("enc_type", F.col("icd9_code").alias("dx"))
        .agg(
            F.count_distinct("pat_id").alias("n_patients"),
            F.count("*").alias("n_encounters"),
        )
    )
    patient_share = (F.col("n_patients") / F.col("n_seen")).alias("patient_share")
    return (
        top_n_per_group(
            dx_counts, ["enc_type"], [F.desc("n_patients"), "dx"], top, "dx_rank"
        )
        .join(patient_totals, "enc_type")
        .select(
            "enc_type", "dx_rank", "dx", "n_patients", "n_encounters", patient_share
        )
    )


def comorbidity_pairs(
    spark: SparkSession, source: Source, min_patients: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Find pairs of diagnosis families that co-occur in at least ``min_patients`` patients.

    ``lift`` is the ratio of a pair's observed count to its expected count under independence.
    """
    extract = open_extract(spark, source)
    patient_diagnoses = ScratchSpace(spark).keep(
        get_coded_diagnoses(extract)
        .join(get_releasable_encounters(extract), "pat_enc_csn_id")
        .select("pat_id", diagnosis_family("icd9_code").alias("family"))
        .distinct()
    )
    n_patients = patient_diagnoses.select("pat_id").distinct().count()
    # Prune families below the threshold, since no pair containing them can reach it.
    family_counts = (
        patient_diagnoses.groupBy("family")
        .count()
        .filter(F.col("count") >= min_patients)
    )
    marginal_product = F.col("n_a").cast("double") * F.col("n_b")
    return (
        count_shared_baskets(
            patient_diagnoses.join(family_counts, "family", "left_semi"),
            "pat_id",
            "family",
        )
        .toDF("family_a", "family_b", "n_both")
        .filter(F.col("n_both") >= min_patients)
        .join(family_counts.toDF("family_a", "n_a"), "family_a")
        .join(family_counts.toDF("family_b", "n_b"), "family_b")
        .select("family_a", "family_b", "n_both", "n_a", "n_b")
        .withColumn("lift", F.col("n_both") * float(n_patients) / marginal_product)
    )


def approx_patients_per_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patients per diagnosis family, by year and overall (``ALL``).

    Intended for quick study feasibility checks. The overall estimate merges the yearly HyperLogLog
    sketches, which deduplicates patients across years without a second scan.
    """
    extract = open_extract(spark, source)
    rollup_keys = F.array(F.col("year").cast("string"), F.lit("ALL"))
    return (
        get_coded_diagnoses(extract)
        .join(
            get_releasable_encounters(extract, having=["contact_date"]),
            "pat_enc_csn_id",
        )
        .withColumns(
            {"dx_family": diagnosis_family("icd9_code"), "year": F.year("contact_day")}
        )
        .groupBy("dx_family", "year")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("pat_id", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("contact_year", F.explode(rollup_keys))
        .groupBy("dx_family", "contact_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients"),
        )
    )
