"""Standard codes for sex, ethnicity and race."""

from __future__ import annotations

from pyspark.sql import Column

from chartveil.functions.values import ColumnOrName, map_values

# Source category labels mapped to research data model codes.
SEX_CODES = {"Female": "F", "Male": "M"}
HISPANIC_CODES = {
    "Hispanic or Latino": "Y",
    "I choose not to provide this information": "R",
    "Unknown": "UN",
    "Unknown/Other": "UN",
}
RACE_CODES = {
    "American Indian or Alaska Native": "01",
    "Asian": "02",
    "Black or African-American": "03",
    "Native Hawaiian and Other Pacific Islander": "04",
    "White or Caucasian": "05",
    "More Than One Race": "06",
    "Patient Refused": "07",
    "I choose not to provide this information": "07",
    "Unknown": "UN",
    "Unknown/Other": "UN",
    "Other": "OT",
}


def sex_code(label: ColumnOrName) -> Column:
    """Map a sex label to its code. Null and unmapped labels default to UN (unknown)."""
    return map_values(label, SEX_CODES, "UN")


def hispanic_code(label: ColumnOrName) -> Column:
    """Map an ethnicity label to its code. Null and unmapped labels default to N (not Hispanic)."""
    return map_values(label, HISPANIC_CODES, "N")


def race_code(label: ColumnOrName) -> Column:
    """Map a race label to its code. Null and unmapped labels default to NI (no information)."""
    return map_values(label, RACE_CODES, "NI")
