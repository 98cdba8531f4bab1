"""Body measurements and tobacco use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartveil.functions.values import (
    ColumnOrName,
    as_column,
    first_match,
    is_true,
    map_values,
)

# Feet and inches, such as 5' 4.5". The closing quote is optional.
HEIGHT_PATTERN = r"""\A([0-9]+)' ([0-9]+(?:\.[0-9]+)?)"?\z"""
INCHES_PER_FOOT = 12
OUNCES_PER_POUND = 16

SMOKED_FLAGS = ("cigarettes_yn", "pipes_yn", "cigars_yn")
SMOKELESS_FLAGS = ("snuff_yn", "chew_yn")

# Source tobacco status labels mapped to research codes. The two mappings intentionally differ.
SMOKING_CODES = {
    "Quit": "03",
    "Passive": "OT",
    "Never": "04",
    "Not Asked": "NI",
    "Yes": "05",
}
TOBACCO_CODES = {
    "Quit": "03",
    "Passive": "04",
    "Never": "02",
    "Not Asked": "NI",
    "Yes": "01",
}


def height_inches(height: ColumnOrName) -> Column:
    """Parse a feet-and-inches string into total inches; null for any other format."""
    feet, inches = (
        F.regexp_extract(height, HEIGHT_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return feet * INCHES_PER_FOOT + inches


def weight_pounds(ounces: ColumnOrName) -> Column:
    return as_column(ounces) / OUNCES_PER_POUND


def smokes() -> Column:
    """Return whether a tobacco history row reports a smoked product. Never null."""
    return _any_yes(SMOKED_FLAGS)


def tobacco_codes(status_label: ColumnOrName) -> list[Column]:
    """Derive ``smoking``, ``tobacco`` and ``tobacco_type`` from a tobacco history row.

    An all-null row, such as for an encounter with no history, is coded as a non-smoker.
    """
    is_smoker = smokes()
    product_cases = [(is_smoker, "01"), (_any_yes(SMOKELESS_FLAGS), "02")]
    return [
        F.when(is_smoker, map_values(status_label, SMOKING_CODES))
        .otherwise("04")
        .alias("smoking"),
        map_values(status_label, TOBACCO_CODES, "NI").alias("tobacco"),
        first_match(product_cases, "04").alias("tobacco_type"),
    ]


def _any_yes(flag_columns: tuple[str, ...]) -> Column:
    return is_true(F.lit("Y").isin(*map(F.col, flag_columns)))
