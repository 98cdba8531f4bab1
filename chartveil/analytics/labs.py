"""Distribution statistics for each lab component's final results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.labs import LAB_VALUE_TYPE
from chartveil.operators.trimming import trim_outliers
from chartveil.plans.selections import get_final_numeric_reports
from chartveil.sources.extract import Source, open_extract
from chartveil.sources.locations import ScratchSpace

# Lab values are fixed-point decimals, so multiplying by this factor gives an exact integer.
VALUE_SCALE_FACTOR = 10_000

QUANTILES = {"p025": 0.025, "p50": 0.5, "p975": 0.975}

# Approximate quantiles have a relative rank error of about 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 2000


def approx_lab_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and central 95% range per lab component and unit, to detect unit errors.

    The count, minimum and maximum are exact.
    """
    value = F.col("ord_num_value")
    estimates = F.percentile_approx(
        value.cast("double"), [*QUANTILES.values()], QUANTILE_ACCURACY
    )

    def get_clamped_quantile(index: int) -> Column:
        # Clamp to [min, max]: a double can't hold all 18 digits and may round out of range.
        estimate = F.col("estimates")[index].cast("decimal(19,4)")
        return F.greatest("min_value", F.least("max_value", estimate)).cast(
            LAB_VALUE_TYPE
        )

    return (
        get_final_numeric_reports(open_extract(spark, source))
        .groupBy("component_id", "reference_unit")
        .agg(
            F.count("*").alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {name: get_clamped_quantile(index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def lab_trimmed_ranges(
    spark: SparkSession, source: Source, deviations: int = 3
) -> DataFrame:
    """Derive an empirical range per lab component, to validate manually entered reference ranges.

    Uses iterative sigma clipping: values more than ``deviations`` standard deviations from the mean
    are removed until no outliers remain. ``n_rounds`` counts the iterations that removed values,
    and the ``kept_`` columns summarize the remaining values.
    """
    lab_results = get_final_numeric_reports(open_extract(spark, source))
    scaled_value = (F.col("ord_num_value") * VALUE_SCALE_FACTOR).cast("bigint")

    def unscale_to_decimal(col_name: str) -> Column:
        return (F.col(col_name).cast("decimal(18,0)") / VALUE_SCALE_FACTOR).cast(
            LAB_VALUE_TYPE
        )

    return trim_outliers(
        lab_results, "component_id", scaled_value, deviations, ScratchSpace(spark).keep
    ).select(
        "component_id",
        "n_values",
        "n_kept",
        F.col("n_trims").cast("int").alias("n_rounds"),
        (F.col("mean") / VALUE_SCALE_FACTOR).alias("kept_mean"),
        (F.col("stddev") / VALUE_SCALE_FACTOR).alias("kept_stddev"),
        unscale_to_decimal("low").alias("kept_min"),
        unscale_to_decimal("high").alias("kept_max"),
    )
