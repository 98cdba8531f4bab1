"""Charlson comorbidity index per patient."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.clinical import split_diagnosis_codes, repaired_diagnosis
from chartveil.functions.values import first_match
from chartveil.plans.selections import get_attended_encounters, get_coded_diagnoses
from chartveil.sources.extract import Source, open_extract


class ConditionGroup(NamedTuple):
    """Diagnosis codes matched by a prefix regex. Not scored if ``severe_form`` is also present."""

    weight: int
    code_starts: str
    severe_form: str | None = None


# ICD-9-CM mapping of the Charlson groups, from Deyo, Cherkin and Ciol, "Adapting a clinical
# comorbidity index for use with ICD-9-CM administrative databases" (1992).
CHARLSON_GROUPS = {
    "myocardial_infarction": ConditionGroup(1, r"41[02]"),
    "heart_failure": ConditionGroup(1, r"428"),
    "peripheral_vascular": ConditionGroup(1, r"441|443\.9|785\.4|V43\.4"),
    "cerebrovascular": ConditionGroup(1, r"43[0-8]"),
    "dementia": ConditionGroup(1, r"290"),
    "chronic_pulmonary": ConditionGroup(1, r"49[0-6]|50[0-5]|506\.4"),
    "rheumatic": ConditionGroup(1, r"710\.[014]|714\.[0-2]|714\.81|725"),
    "peptic_ulcer": ConditionGroup(1, r"53[1-4]"),
    "mild_liver": ConditionGroup(1, r"571\.[2456]", severe_form="severe_liver"),
    "diabetes": ConditionGroup(1, r"250\.[0-37]", severe_form="complicated_diabetes"),
    "complicated_diabetes": ConditionGroup(2, r"250\.[4-6]"),
    "paralysis": ConditionGroup(2, r"342|344\.1"),
    "renal": ConditionGroup(2, r"58[2568]|583\.[0-7]"),
    "cancer": ConditionGroup(
        2,
        r"1[4-6][0-9]|17[0-24-9]|18[0-9]|19[0-5]|20[0-8]",
        severe_form="metastatic_cancer",
    ),
    "severe_liver": ConditionGroup(3, r"456\.[0-2]|572\.[2-8]"),
    "metastatic_cancer": ConditionGroup(6, r"19[6-9]"),
    "aids": ConditionGroup(6, r"04[2-4]"),
}
BITS = {name: 2**position for position, name in enumerate(CHARLSON_GROUPS)}


def comorbidity_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each registered patient's Charlson comorbidity index, for risk adjustment.

    Uses diagnoses from all attended encounters. Code lists are split, and each code is trimmed and
    uppercased. ``conditions`` lists the groups that contribute to ``score``.
    """
    extract = open_extract(spark, source)
    groups = CHARLSON_GROUPS.items()
    group_bit = first_match(
        (_code_starts_with(group.code_starts), BITS[name]) for name, group in groups
    )
    codes = F.transform(split_diagnosis_codes("icd9_code"), repaired_diagnosis)
    patient_bitmasks = (
        get_coded_diagnoses(extract)
        .withColumn("code", F.explode(codes))
        .filter(_code_starts_with("|".join(group.code_starts for _, group in groups)))
        .groupBy("pat_enc_csn_id")
        .agg(F.bit_or(group_bit).alias("found"))
        .join(get_attended_encounters(extract), "pat_enc_csn_id")
        .groupBy("pat_id")
        .agg(F.bit_or("found").alias("found"))
    )
    score = sum(
        F.when(_counts(name), group.weight).otherwise(0) for name, group in groups
    )
    condition_names = F.array_compact(
        F.array(*(F.when(_counts(name), name) for name in sorted(BITS)))
    )
    return (
        extract.table("patient")
        .join(patient_bitmasks, "pat_id", "left")
        .select("pat_id", score.alias("score"), condition_names.alias("names"))
        .select(
            "pat_id",
            "score",
            F.size("names").alias("n_conditions"),
            F.when(F.col("score") > 0, F.array_join("names", ", ")).alias("conditions"),
        )
    )


def _code_starts_with(pattern: str) -> Column:
    return F.col("code").rlike(rf"\A(?:{pattern})")


def _counts(group_name: str) -> Column:
    """Return whether the patient's bitmask includes the group but not its severe form."""
    mask = BITS[group_name] | BITS.get(CHARLSON_GROUPS[group_name].severe_form, 0)
    return F.col("found").bitwiseAND(mask) == BITS[group_name]
