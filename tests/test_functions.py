"""Value-level tests for the column transformations."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartveil.functions import clinical, dates, demographics, labs, values, vitals
from chartveil.functions.pseudonyms import SecretKey, generate_secret, permute
from tests.support.extracts import INFINITY, NAN, parse_timestamp


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(column_fn, data_type, cases):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = [result for (result,) in df.select(column_fn("value")).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_outputs


def test_procedure_type_requires_full_string_match(check):
    # The malformed codes are synthetic.
    malformed = ["W1234", "j1234", "99213\n", " 99213", "９９２１３", "+99213", None]
    code_types = {
        "99213": "C1",
        "0001F": "C2",
        "+0001T": "C2",
        "A1234": "HC",
        "V1234": "HC",
    }
    check(clinical.procedure_type, "string", code_types | dict.fromkeys(malformed))


def test_diagnosis_repair_only_fixes_formatting(check):
    repaired = {
        " 401.9": "401.9",
        "v07.2": "V07.2",
        "25000": "250.00",
        "E8120": "E812.0",
    }
    invalid = dict.fromkeys(["LOCAL1", "25", "250.000", "", None])
    check(clinical.repaired_diagnosis, "string", {**repaired, "250.": "250", **invalid})


def test_heights_must_be_feet_and_inches(check):
    heights = {"5' 4.5\"": 64.5, "6' 0": 72.0}
    invalid = ["5'4\"", "64in", "5'  4\"", "5' .5\"", "5' 4\"\n", "", None]
    check(vitals.height_inches, "string", heights | dict.fromkeys(invalid))


def test_unit_normalization_applies_only_first_matching_rule(check):
    units = {
        "Thousand cells": "Thousand cell",
        "Units/Units": "U/U",
        "MCG": "UG",
        "mcg": "mcg",
    }
    check(labs.standard_unit, "string", {**units, None: None})


def test_comparison_operators_are_stripped_from_lower_bounds(check):
    bounds = {
        "> OR = 5": ("5", "GE"),
        "< OR = 5": ("5", "LE"),
        "<5": ("5", "GT"),
        ">=5": ("5", "LT"),
        "O<R 5": ("5", "GT"),
        "> or = 5": ("or  5", "LT"),
        "<": (None, "GT"),
        " 5 ": ("5", "EQ"),
        None: (None, "EQ"),
    }
    check(
        lambda bound: F.struct(*labs.parse_normal_range(bound, bound)[:2]),
        "string",
        bounds,
    )


def test_comparison_operators_are_stripped_only_from_listed_upper_bounds(check):
    bounds = {"<=100": ("100", "LE"), ">9Immune": ("9", "LT"), ">61": (">61", "LE")}
    bounds[None] = (None, "NO")
    check(
        lambda bound: F.struct(*labs.parse_normal_range(bound, bound)[2:]),
        "string",
        bounds,
    )


def test_demographic_labels_match_exactly_or_fall_back_to_default(check):
    check(demographics.sex_code, "string", {"Female": "F", "female": "UN", None: "UN"})
    check(
        demographics.hispanic_code,
        "string",
        {"Unknown/Other": "UN", "Other": "N", None: "N"},
    )
    check(demographics.race_code, "string", {"Asian": "02", "ASIAN": "NI", None: "NI"})


def test_decimals_are_formatted_without_exponent_or_trailing_zeros(check):
    strings = ["0", "100", "0.5", "-7.25", "0.0001", "99999999999999.9999"]
    check(
        values.decimal_text,
        "decimal(18,4)",
        {Decimal(s): s for s in strings} | {None: None},
    )


def test_non_finite_values_become_null(check):
    check(
        values.finite,
        "double",
        {-1.5: -1.5, NAN: None, INFINITY: None, -INFINITY: None},
    )


def test_time_of_day_formats_hours_and_minutes_even_in_dst_gap(check):
    times = {
        parse_timestamp("2020-03-05 14:07:59"): "14:07",
        parse_timestamp("2021-03-14 02:30"): "02:30",
        None: None,
    }
    check(dates.time_of_day, "timestamp_ntz", times)


def test_date_shifts_use_calendar_days(check):
    date_cases = {
        parse_timestamp("2020-03-01 23:59"): date(2020, 2, 29),
        parse_timestamp("1970-01-01"): date(1969, 12, 31),
    }
    timestamp_cases = {
        parse_timestamp("2021-03-15 02:30"): parse_timestamp("2021-03-14 02:30"),
        None: None,
    }
    check(lambda ts: dates.shift_day(ts, F.lit(-1)), "timestamp_ntz", date_cases)
    check(
        lambda ts: dates.shift_timestamp(ts, F.lit(-1)),
        "timestamp_ntz",
        timestamp_cases,
    )


def test_clock_seconds_floors_fractional_seconds(check):
    seconds = {
        parse_timestamp("1970-01-01 00:01:01.9"): 61,
        parse_timestamp("1969-12-31 23:59:59.5"): -1,
    }
    check(dates.clock_seconds, "timestamp_ntz", seconds)


@pytest.mark.parametrize("factors", [(1, 7), (30, 31), (64, 10)])
def test_keyed_permutation_is_bijective(spark, factors):
    size = factors[0] * factors[1]
    key = SecretKey(spark, generate_secret())
    permuted_df = permute(spark.range(size), "id", key, factors)
    assert sorted(number for (number,) in permuted_df.collect()) == list(range(size))
