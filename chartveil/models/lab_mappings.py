"""Suggest LOINC codes for lab components based on their result statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.labs import standard_unit
from chartveil.operators.asof import with_preceding_max
from chartveil.plans.lookups import code_set
from chartveil.plans.selections import get_final_numeric_reports
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import ScratchSpace

# Keys for matching components, from the most specific to an unconstrained fallback.
MATCH_KEY_LEVELS = (("unit", "reference_low", "reference_high"), ("unit",), ())

# The nearest-neighbor search bins medians into chunks that each span a factor of
# e ** (1 / CHUNKS_PER_LEVEL).
CHUNKS_PER_LEVEL = 1000


def lab_mapping_suggestions(
    spark: SparkSession, source: Source, min_values: int = 30
) -> DataFrame:
    """Suggest a LOINC code for each lab component from the most similar mapped component.

    The match is the component with the nearest median among those with the same most frequent unit
    and reference range, falling back to the same unit and then to all mapped components. A
    component's own mapping is ignored, so a suggestion that differs from ``known_target`` flags
    that mapping for review.
    """
    components = ScratchSpace(spark).keep(
        _summarize_components(open_extract(spark, source), min_values)
    )
    return components.join(
        _find_nearest_mapped(components), "component_id", "left"
    ).select(
        "component_id",
        "n_values",
        "known_target",
        "similar_component",
        "suggested_target",
    )


def _summarize_components(extract: Extract, min_values: int) -> DataFrame:
    results = get_final_numeric_reports(extract)
    medians = results.groupBy("component_id").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(F.col("ord_num_value").cast("double"), 0.5, 2000).alias(
            "median"
        ),
    )
    reference_cols = ("reference_unit", "reference_low", "reference_high")
    most_frequent_references = (
        results.groupBy("component_id", *reference_cols)
        .count()
        .groupBy("component_id")
        .agg(F.max(F.struct("count", *reference_cols)).alias("typed"))
        .select("component_id", "typed.*")
        .withColumn("unit", standard_unit("reference_unit"))
    )
    targets = (
        code_set(extract, "loinc")
        .groupBy("source_code")
        .agg(F.min("target_code").alias("known_target"))
    )
    return (
        medians.filter(F.col("n_values") >= min_values)
        .join(most_frequent_references, "component_id")
        .join(
            targets,
            F.col("component_id").cast("string") == F.col("source_code"),
            "left",
        )
        .select(
            "component_id", "n_values", "median", *MATCH_KEY_LEVELS[0], "known_target"
        )
    )


def _find_nearest_mapped(components: DataFrame) -> DataFrame:
    """Find the mapped component with the nearest median for each component.

    Checking only the adjacent mapped median in each sort direction avoids a pairwise comparison.
    """
    match_keys = F.array(
        *(F.array(*key_cols).cast("array<string>") for key_cols in MATCH_KEY_LEVELS)
    )
    direction = F.col("direction")
    candidate_struct = F.struct("level", "tiebreak", "component_id", "known_target")
    exploded_df = (
        components.select("*", F.posexplode(match_keys).alias("likeness", "shared"))
        .withColumn("direction", F.explode(F.lit([1, -1])))
        .withColumns(
            {
                "level": F.asinh("median") * direction,
                "tiebreak": F.col("component_id") * direction,
            }
        )
        .withColumns(
            {
                "chunk": F.floor(F.col("level") * CHUNKS_PER_LEVEL),
                "candidate": F.when(F.isnotnull("known_target"), candidate_struct),
            }
        )
    )
    keys = ["likeness", "shared", "direction"]
    order_by = ["level", "tiebreak"]
    distance = F.col("level") - F.col("neighbour.level")
    return (
        with_preceding_max(
            exploded_df, "candidate", keys, "chunk", order_by, "neighbour"
        )
        .filter(F.isnotnull("neighbour"))
        .groupBy("component_id")
        .agg(
            F.min(F.struct("likeness", distance, "neighbour"))["neighbour"].alias(
                "best"
            )
        )
        .selectExpr(
            "component_id",
            "best.component_id AS similar_component",
            "best.known_target AS suggested_target",
        )
    )
