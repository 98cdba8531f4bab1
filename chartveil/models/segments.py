"""Segment patients by diagnoses, medications and utilization."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.functions.clinical import diagnosis_family
from chartveil.models.training import (
    hash_bucket,
    training_rows,
    with_counts,
    with_features,
)
from chartveil.operators.joins import union_all
from chartveil.operators.ranking import top_n_per_group
from chartveil.plans.selections import get_attended_encounters, get_coded_diagnoses
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import ScratchSpace

TRAIT_BUCKETS = 8192
N_TOP_TRAITS = 3

# Weight of a tenfold increase in encounters, relative to the unit-length trait vector.
LOG_UTILIZATION_WEIGHT = 0.25

COUNT_COLUMNS = ["n_encounters", "n_diagnosis_families", "n_medications"]


def patient_segments(
    spark: SparkSession, source: Source, n_segments: int = 8
) -> DataFrame:
    """Cluster all registered patients with k-means to identify subgroups for study.

    Diagnosis families and medications are weighted by frequency, which emphasizes chronic disease.
    Returns one row per patient with a 1-based ``segment`` and the underlying counts. Patients with
    no traits are assigned to segment 0. ``segment_traits`` lists the segment's most
    overrepresented traits.
    """
    extract = open_extract(spark, source)
    scratch = ScratchSpace(spark)
    traits = scratch.keep(_count_patient_traits(extract))
    patients = scratch.keep(_get_patient_histories(extract, traits))
    has_traits = F.isnotnull("traits")
    n_patients, n_with_traits = patients.agg(
        F.count("*"), F.count_if(has_traits)
    ).first()

    assignment_dfs = [
        patients.filter(~has_traits).select(
            "pat_id", F.lit(0).alias("segment"), *COUNT_COLUMNS
        )
    ]
    if n_with_traits:
        kmeans = KMeans(k=n_segments, distanceMeasure="cosine", tol=1e-3, seed=0)
        segment = (F.col("prediction") + 1).alias("segment")
        with training_rows(
            _build_profiles(patients.filter(has_traits)), "pat_id", n_with_traits
        ) as cached_df:
            predictions = kmeans.fit(cached_df).transform(cached_df)
            assignment_dfs.append(
                scratch.keep(predictions.select("pat_id", segment, *COUNT_COLUMNS))
            )
    assignments = union_all(assignment_dfs)
    # Safe to broadcast: the summaries, like the segment sizes, have one row per segment.
    summaries = F.broadcast(_describe_segments(assignments, traits, n_patients))
    return assignments.join(summaries, "segment").select(
        *assignments.columns, "segment_size", "segment_traits"
    )


def _count_patient_traits(extract: Extract) -> DataFrame:
    """Return each patient's traits, such as ``dx 250`` and ``rx 20031``, with their ``count``."""
    diagnoses = get_coded_diagnoses(extract).select(
        "pat_enc_csn_id",
        F.concat(F.lit("dx "), diagnosis_family("icd9_code")).alias("trait"),
    )
    medications = extract.table("order_med", having=["medication_id"]).select(
        "pat_enc_csn_id", F.concat(F.lit("rx "), "medication_id").alias("trait")
    )
    traits = union_all([diagnoses, medications]).join(
        get_attended_encounters(extract), "pat_enc_csn_id"
    )
    return traits.groupBy("pat_id", "trait").count()


def _get_patient_histories(extract: Extract, traits: DataFrame) -> DataFrame:
    """Return every patient's counts, and their ``traits`` as a bounded set of weighted buckets."""
    weighted_bucket = F.struct(
        hash_bucket("trait", TRAIT_BUCKETS).alias("bucket"),
        (F.log2("count").cast("int") + 1).alias("weight"),
    )
    encounter_counts = (
        get_attended_encounters(extract)
        .groupBy("pat_id")
        .agg(F.count("*").alias("n_encounters"))
    )
    histories = traits.groupBy("pat_id").agg(
        F.count_if(F.col("trait").startswith("dx")).alias("n_diagnosis_families"),
        F.count_if(F.col("trait").startswith("rx")).alias("n_medications"),
        F.collect_set(weighted_bucket).alias("traits"),
    )
    return (
        extract.table("patient")
        .select("pat_id")
        .join(encounter_counts, "pat_id", "left")
        .join(histories, "pat_id", "left")
        .fillna(0, COUNT_COLUMNS)
    )


def _build_profiles(patients: DataFrame) -> DataFrame:
    repeated_buckets = F.transform(
        "traits", lambda trait: F.array_repeat(trait.bucket, trait.weight)
    )
    utilization = F.log10(F.col("n_encounters") + 1) * LOG_UTILIZATION_WEIGHT
    return (
        patients.transform(
            with_counts, F.flatten(repeated_buckets), "weights", TRAIT_BUCKETS
        )
        .transform(Normalizer(inputCol="weights", outputCol="profile").transform)
        .transform(with_features, {"use_of_care": utilization}, "profile")
        .select("pat_id", *COUNT_COLUMNS, "features")
    )


def _describe_segments(
    assignments: DataFrame, traits: DataFrame, n_patients: int
) -> DataFrame:
    segment_sizes = assignments.groupBy("segment").agg(
        F.count("*").alias("segment_size")
    )
    overall_prevalence = (
        F.sum("n_having").over(Window.partitionBy("trait")) / n_patients
    )
    enriched_traits = (
        traits.join(assignments, "pat_id")
        .groupBy("segment", "trait")
        .agg(F.count("*").alias("n_having"))
        .join(F.broadcast(segment_sizes), "segment")
        .withColumn(
            "excess", F.col("n_having") / F.col("segment_size") - overall_prevalence
        )
        .filter(F.col("excess") > 0)
    )
    ranked_traits = F.sort_array(F.collect_list(F.struct("rank", "trait")))["trait"]
    top_traits = (
        top_n_per_group(
            enriched_traits,
            ["segment"],
            [F.desc("excess"), "trait"],
            N_TOP_TRAITS,
            "rank",
        )
        .groupBy("segment")
        .agg(F.array_join(ranked_traits, ", ").alias("segment_traits"))
    )
    return segment_sizes.join(top_traits, "segment", "left")
