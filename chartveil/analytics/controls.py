"""Matched control sampling for case-control studies, without materializing all candidate pairs.

Each patient's eligibility period is decomposed into a few aligned spans of 1, 2, 4, ... days
(dyadic intervals). A date falls in exactly one span of each length, so the spans containing a
case's index date include each eligible control exactly once. Members are numbered consecutively
by span, which reduces sampling a control to sampling a row index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.operators.joins import join_derived
from chartveil.operators.numbering import number_rows
from chartveil.plans.selections import get_attended_encounters
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import ScratchSpace

# Spans of up to 2**MAX_SPAN_BITS days cover the full range of the timestamp type.
MAX_SPAN_BITS = 27
SPAN_KEYS = ("sex_c", "birth_year", "bits", "span_no")


def matched_controls(
    spark: SparkSession,
    source: Source,
    diagnosis_family: str = "250",
    n_controls: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Sample controls matched on sex and birth year for each newly diagnosed patient.

    A control's encounter history must span the case's ``index_day``, with no matching diagnosis on
    or before that date. Controls may be diagnosed later and may be reused across cases. Sampling
    is uniform over the ``n_eligible`` candidates. A case with no eligible controls gets a single
    row with ``control_no`` 0.
    """
    scratch = ScratchSpace(spark)
    patients = scratch.keep(
        _get_patient_histories(open_extract(spark, source), diagnosis_family)
    )
    sorted_members = _get_eligibility_spans(patients).orderBy(*SPAN_KEYS, "pat_id")
    members = number_rows(sorted_members, "number", 0, scratch.keep).rows
    spans = members.groupBy(*SPAN_KEYS).agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )

    cases = patients.filter(F.isnotnull("index_day")).withColumnRenamed(
        "pat_id", "case_pat_id"
    )
    case_spans = _explode_span_bits(cases).withColumn(
        "span_no", _span_index(F.unix_date("index_day"))
    )
    case_window = Window.partitionBy("case_pat_id")
    span_offset = F.col("drawn") - F.col("before")
    sampled_controls = (
        join_derived(case_spans, spans, SPAN_KEYS)
        .withColumn(
            "before", F.sum("size").over(case_window.orderBy("bits")) - F.col("size")
        )
        .withColumn("n_eligible", F.sum("size").over(case_window))
        .select(
            "*",
            F.posexplode(_sample_control_indices(n_controls, seed)).alias(
                "place", "drawn"
            ),
        )
        .filter(span_offset.between(0, F.col("size") - 1))
        .select(
            "case_pat_id",
            "n_eligible",
            "place",
            (F.col("first") + span_offset).alias("number"),
        )
        .join(
            members.select("number", F.col("pat_id").alias("control_pat_id")), "number"
        )
    )
    return cases.join(sampled_controls, "case_pat_id", "left").select(
        "case_pat_id",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("control_no"),
        "control_pat_id",
        "index_day",
        F.coalesce("n_eligible", F.lit(0)).alias("n_eligible"),
    )


def _get_patient_histories(extract: Extract, diagnosis_family: str) -> DataFrame:
    """Return each patient's stratum, first and last contact dates, and first diagnosis date."""
    diagnosed_encounters = (
        extract.stored("pat_enc_dx")
        .filter(F.col("icd9_code").startswith(diagnosis_family))
        .select("pat_enc_csn_id", F.lit(True).alias("diagnosed"))
        .distinct()
    )
    strata = extract.table("patient", having=["birth_date", "sex_c"]).select(
        "pat_id", "sex_c", F.year("birth_date").alias("birth_year")
    )
    return (
        get_attended_encounters(extract, having=["contact_date"])
        .join(diagnosed_encounters, "pat_enc_csn_id", "left")
        .groupBy("pat_id")
        .agg(
            F.min("contact_day").alias("first_day"),
            F.max("contact_day").alias("last_day"),
            F.min(F.when(F.col("diagnosed"), F.col("contact_day"))).alias("index_day"),
        )
        .join(strata, "pat_id")
    )


def _get_eligibility_spans(patients: DataFrame) -> DataFrame:
    """Decompose each patient's control eligibility period into maximal aligned spans."""
    start = F.unix_date("first_day")
    stop = F.least(F.unix_date("last_day") + 1, F.unix_date("index_day"))
    start_idx = _span_index(start - 1) + 1
    stop_idx = _span_index(stop)
    # At each length, only the first and last span in range can lack a sibling to merge with.
    boundary_spans = F.array(
        F.when(start_idx % 2 != 0, start_idx), F.when(stop_idx % 2 != 0, stop_idx - 1)
    )
    spans = (
        _explode_span_bits(patients)
        .filter(start_idx < stop_idx)
        .withColumn("span_no", F.explode(boundary_spans))
    )
    return spans.filter(F.isnotnull("span_no")).select(*SPAN_KEYS, "pat_id")


def _explode_span_bits(df: DataFrame) -> DataFrame:
    return df.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(MAX_SPAN_BITS))))


def _span_index(epoch_day: Column) -> Column:
    return F.call_function("shiftright", epoch_day, F.col("bits"))


def _sample_control_indices(n_controls: int, seed: int) -> Column:
    """Sample up to ``n_controls`` indices from ``[0, n_eligible)`` without replacement."""

    def append_next_sample(sampled: Column, draw_idx: Column) -> Column:
        offset = F.pmod(
            F.xxhash64(F.lit(seed), "case_pat_id", draw_idx),
            F.col("n_eligible") - draw_idx,
        )
        unused_idx = F.aggregate(
            F.sort_array(sampled), offset, lambda acc, x: acc + (acc >= x).cast("int")
        )
        return F.array_append(sampled, unused_idx)

    draw_indices = F.sequence(F.lit(0), F.least(F.lit(n_controls), "n_eligible") - 1)
    return F.aggregate(
        draw_indices, F.array().cast("array<bigint>"), append_next_sample
    )
