"""Standardization of lab values, units, normal ranges and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartveil.functions.values import (
    ColumnOrName,
    as_column,
    first_match,
    is_full_match,
    map_values,
)

# Data type for lab values, and a regex for the numbers it can represent exactly.
LAB_VALUE_TYPE = "decimal(18,4)"
NUMERIC_PATTERN = r"-?[0-9]{1,14}(?:\.[0-9]{1,4})?"

# Source system codes for result statuses and lab order types (new or converted).
FINAL_STATUS = 3
WITHDRAWN_STATUS = 5
LAB_ORDER_TYPES = (7, 61)

# Sentinel value that marks a text result, and the recognized qualitative values.
NON_NUMERIC_SENTINEL = 9999999
QUALITATIVE_WORDS = ("BORDERLINE", "POSITIVE", "NEGATIVE", "UNDETERMINED")

# Source result flags mapped to research codes, and the flags that require notifying the ward.
ABNORMAL_CODES = {2: "AB", 3: "CR", 4: "AL", 5: "AH", 6: "CL", 7: "CH"}
CRITICAL_FLAGS = (3, 6, 7)

# Flags for values below and above the normal range.
LOW_FLAGS = (4, 6)
HIGH_FLAGS = (5, 7)

# Local unit tokens mapped to their standard spelling, in order of precedence.
UNIT_SPELLINGS = {"cells": "cell", "Thousand": "K", "Units": "U", "MCG": "UG"}

# Lower-bound comparison operators mapped to modifier codes, in order of precedence. A bare operator
# takes the bound as its left operand: "<5" means that normal values are greater than 5.
LOW_BOUND_MODIFIERS = {"> OR =": "GE", "< OR =": "LE", "<": "GT", ">": "LT"}
LOW_BOUND_SIGNS = ("<", ">", "OR", "=")

# Known raw upper bounds that contain an operator, mapped to (number, modifier code).
HIGH_BOUNDS = {
    ">60": ("60", "GT"),
    ">=60": ("60", "GE"),
    ">9Immune": ("9", "LT"),
    "<2.2": ("2.2", "LT"),
    "<=60": ("60", "LE"),
    "<100": ("100", "LT"),
    "<=100": ("100", "LE"),
}


def is_final() -> Column:
    return F.col("result_status_c") == FINAL_STATUS


def is_lab_order() -> Column:
    return F.col("order_type_c").isin(*LAB_ORDER_TYPES)


def is_numeric() -> Column:
    """Return whether a result is numeric; null if it has no value."""
    return F.col("ord_num_value") != NON_NUMERIC_SENTINEL


def is_interpretable() -> Column:
    """Return whether a result is numeric or a recognized qualitative value."""
    return F.col("ord_num_value").isNotNull() & (
        is_numeric() | _normalized_result_text().isin(*QUALITATIVE_WORDS)
    )


def numeric_result() -> Column:
    """Return the numeric value, or null for a text result."""
    return F.when(is_numeric(), F.col("ord_num_value"))


def qualitative_result() -> Column:
    """Return the recognized qualitative value, UN for other text, or NI for a non-text result."""
    result_text = _normalized_result_text()
    qualitative_value = F.when(
        result_text.isin(*QUALITATIVE_WORDS), result_text
    ).otherwise("UN")
    return F.when(~is_numeric(), qualitative_value).otherwise("NI")


def abnormal_code(flag: ColumnOrName) -> Column:
    return map_values(flag, ABNORMAL_CODES, "NI")


def standard_unit(unit: ColumnOrName) -> Column:
    """Standardize a unit by applying only the first matching ``UNIT_SPELLINGS`` replacement."""
    raw_unit = as_column(unit)
    replacements = (
        (raw_unit.contains(token), F.replace(raw_unit, F.lit(token), F.lit(standard)))
        for token, standard in UNIT_SPELLINGS.items()
    )
    return first_match(replacements, raw_unit)


def parse_normal_range(low: ColumnOrName, high: ColumnOrName) -> list[Column]:
    """Parse a free-text normal range into lower and upper bounds and their modifier codes."""
    low, high = as_column(low), as_column(high)
    stripped_low = low
    for operator in LOW_BOUND_SIGNS:
        stripped_low = F.replace(stripped_low, F.lit(operator))
    low_modifiers = (
        (low.contains(operator), code) for operator, code in LOW_BOUND_MODIFIERS.items()
    )
    high_numbers = {raw: number for raw, (number, _) in HIGH_BOUNDS.items()}
    high_modifiers = {raw: code for raw, (_, code) in HIGH_BOUNDS.items()}
    high_modifier = F.when(high.isNull(), "NO").otherwise(
        map_values(high, high_modifiers, "LE")
    )
    return [
        F.nullif(F.trim(stripped_low), F.lit("")).alias("norm_range_low"),
        first_match(low_modifiers, "EQ").alias("norm_modifier_low"),
        map_values(high, high_numbers, high).alias("norm_range_high"),
        high_modifier.alias("norm_modifier_high"),
    ]


def parse_numeric_bound(bound: ColumnOrName) -> Column:
    """Cast a free-text bound to the lab value type; null unless the whole string is numeric."""
    return F.when(
        is_full_match(bound, NUMERIC_PATTERN), as_column(bound).try_cast(LAB_VALUE_TYPE)
    )


def _normalized_result_text() -> Column:
    return F.upper("ord_value")
