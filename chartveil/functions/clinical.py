"""Coding rules for procedures, diagnoses, problem list entries and medication orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartveil.functions.values import (
    ColumnOrName,
    first_match,
    is_full_match,
    map_values,
)

# Code regex for each research procedure type: standard, tracking and supply codes.
PROCEDURE_CODE_PATTERNS = {
    "C1": r"[0-9]{5}",
    "C2": r"\+?[0-9]{4}[A-Z]",
    "HC": r"[A-V][0-9]{4}",
}

# Professional billing transaction type for a charge, as opposed to a payment or an adjustment.
CHARGE_TRANSACTION = 1

# Source problem statuses mapped to research codes, and the status that marks a deleted entry.
CONDITION_STATUS_CODES = {1: "AC", 2: "RS"}
DELETED_PROBLEM = 3

# Candidate columns for a medication order's start date, in order of precedence.
MEDICATION_START_COLUMNS = (
    "order_start_time",
    "start_date",
    "order_inst",
    "ordering_date",
)

# An ICD-9-CM code is a category (a disease, V or E code) with up to two decimal digits.
DIAGNOSIS_CATEGORY_PATTERN = r"[0-9]{3}|V[0-9]{2}|E[0-9]{3}"
DIAGNOSIS_CODE_PATTERN = rf"(?:{DIAGNOSIS_CATEGORY_PATTERN})(?:\.[0-9][0-9]?)?"
DIAGNOSIS_FAMILY_LENGTH = 3


def procedure_type(code: ColumnOrName) -> Column:
    """Classify a procedure code by the pattern it fully matches; null if it is malformed."""
    patterns = PROCEDURE_CODE_PATTERNS.items()
    return first_match(
        (is_full_match(code, pattern), code_type) for code_type, pattern in patterns
    )


def is_procedure_code(code: ColumnOrName) -> Column:
    """Return whether a code matches any procedure code pattern, using a single regex."""
    return is_full_match(code, "|".join(PROCEDURE_CODE_PATTERNS.values()))


def condition_status(status: ColumnOrName) -> Column:
    return map_values(status, CONDITION_STATUS_CODES, "NI")


def diagnosis_family(code: ColumnOrName) -> Column:
    """Return the category of a diagnosis code, such as 250 for 250.01."""
    return F.substring(code, 1, DIAGNOSIS_FAMILY_LENGTH)


def split_diagnosis_codes(value: ColumnOrName) -> Column:
    """Split a comma- or semicolon-delimited string into an array of codes."""
    return F.split(value, "[,;]")


def repaired_diagnosis(code: ColumnOrName) -> Column:
    """Trim and uppercase a diagnosis code and normalize its decimal point; null if invalid."""
    normalized = F.upper(F.trim(code))
    lenient_pattern = rf"({DIAGNOSIS_CATEGORY_PATTERN})\.?([0-9]?[0-9]?)"
    dotted_code = F.regexp_replace(normalized, lenient_pattern, "$1.$2")
    return F.when(
        is_full_match(normalized, lenient_pattern), F.rtrim(dotted_code, F.lit("."))
    )


def medication_start() -> Column:
    return F.coalesce(*MEDICATION_START_COLUMNS)


def medication_start_source() -> Column:
    """Return the name of the column that supplies a medication order's start date."""
    return first_match((F.isnotnull(name), name) for name in MEDICATION_START_COLUMNS)
