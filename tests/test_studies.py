"""Tests for study tables and reports against hand-calculated expected results."""

from collections import Counter, defaultdict

import pytest

from chartveil.analytics.comorbidity import comorbidity_index
from chartveil.analytics.controls import matched_controls
from chartveil.analytics.incidence import diagnosis_incidence
from chartveil.quality.feeds import placeholder_ids
from chartveil.quality.privacy import COUNT_KEYS
from tests.support.extracts import parse_timestamp, make_encounter, write_extract
from tests.support.results import column, run_statement


def test_charlson_index_handles_inconsistent_code_formats(spark, tmp_path):
    scores = {
        " 428.0 ": 1,
        "v43.4": 1,
        "25040": 2,
        "401.9, 162.9;042": 8,
        "250.00,250.41": 2,
        "197.0; 162.9": 6,
        "4280000": 0,
        "401.9": 0,
    }
    extract = write_extract(
        tmp_path,
        patient=({"pat_id": code} for code in scores),
        pat_enc=(make_encounter(n, code, None) for n, code in enumerate(scores)),
        pat_enc_dx=(
            {"pat_enc_csn_id": n, "icd9_code": code} for n, code in enumerate(scores)
        ),
    )
    assert (
        dict(comorbidity_index(spark, extract).select("pat_id", "score").collect())
        == scores
    )


def test_high_volume_providers_and_slips_are_not_flagged_as_placeholders(
    spark, tmp_path
):
    visit_counts = {
        "unknown": 300,
        "nobody": 250,
        "a": 90,
        "b": 70,
        "c": 40,
        "d": 30,
        "e": 12,
        "f": 1,
    }
    providers = enumerate(Counter(visit_counts).elements())
    charges = [*(("0", n) for n in range(12)), *[("long stay", 1)] * 99]
    charges += [("1", 1), ("1", 2), ("2", 3)]
    extract = write_extract(
        tmp_path,
        pat_enc=(
            make_encounter(n, str(n), None, visit_provider_id=provider_id)
            for n, provider_id in providers
        ),
        tdl_tran=(
            {"charge_slip_number": slip, "int_pat_id": str(n)} for slip, n in charges
        ),
    )
    placeholders_df = placeholder_ids(spark, extract).filter(
        "column_name <> 'int_pat_id'"
    )
    assert sorted(placeholders_df.select("id", "size", "largest_real").collect()) == [
        ("0", 12, 2),
        ("nobody", 250, 90),
        ("unknown", 300, 90),
    ]


@pytest.mark.parametrize("n_sites", [11, 40])
def test_detects_per_site_placeholders_across_many_sites(spark, tmp_path, n_sites):
    # The providers are synthetic test data.
    placeholder_counts = {f"site {n}": 50 + n % 3 for n in range(n_sites)}
    real_counts = {f"doctor {n}": 1 + n % 8 for n in range(60)}
    providers = enumerate(Counter(placeholder_counts | real_counts).elements())
    extract = write_extract(
        tmp_path,
        pat_enc=(
            make_encounter(n, str(n), None, visit_provider_id=provider_id)
            for n, provider_id in providers
        ),
    )
    expected = sorted(
        (provider_id, size, 8) for provider_id, size in placeholder_counts.items()
    )
    for actual in (
        placeholder_ids(spark, extract).collect(),
        run_statement(extract, "placeholder_ids"),
    ):
        assert (
            sorted((row["id"], row["size"], row["largest_real"]) for row in actual)
            == expected
        )


def test_detects_only_known_placeholders_in_sample(spark, test_data):
    detected_ids = {
        row.id for row in placeholder_ids(spark, test_data / "sf0.1").collect()
    }
    assert detected_ids == {"Z999999999", "99999999", "4999999999", "0", "19999999999"}


def test_days_at_risk_end_at_onset(spark, tmp_path):
    visit_dates = {
        "a": ["2019-01-01", "2020-01-10", "2021-01-05"],
        "b": ["2019-12-01", "2020-12-31"],
    }
    visits = [(pat_id, day) for pat_id in visit_dates for day in visit_dates[pat_id]]
    extract = write_extract(
        tmp_path,
        patient=(
            {"pat_id": pat_id, "birth_date": parse_timestamp("1961-06-01")}
            for pat_id in visit_dates
        ),
        pat_enc=(make_encounter(n, *visit) for n, visit in enumerate(visits)),
        pat_enc_dx=(
            {"pat_enc_csn_id": n, "icd9_code": dx}
            for n, dx in [(1, "250.0"), (3, "401")]
        ),
    )
    assert sorted(diagnosis_incidence(spark, extract).collect()) == [
        ("250", 2020, 50, 1, 10 + 32, 365_250 / 42),
        ("250", 2021, 60, 0, 0, None),
        ("401", 2020, 50, 0, 366, 0.0),
        ("401", 2021, 60, 0, 5, 0.0),
    ]


@pytest.mark.job("matched_controls")
def test_each_case_is_matched_to_distinct_eligible_controls(source, run):
    matches_by_case = defaultdict(list)
    for row in run.rows:
        matches_by_case[row["case_pat_id"]].append(row)
    cases = run_statement(source, "eligible_controls")
    assert len(matches_by_case) == len(cases)
    for case in cases:
        rows = matches_by_case[case["case_pat_id"]]
        n_eligible = len(case["eligible"])
        controls = set(column(rows, "control_pat_id"))
        assert sorted(column(rows, "control_no")) == (
            [*range(1, min(n_eligible, 4) + 1)] or [0]
        )
        assert len(controls) == len(rows) and controls <= set(
            case["eligible"] or [None]
        )
        assert set(column(rows, "index_day")) == {case["index_day"]}
        assert set(column(rows, "n_eligible")) == {n_eligible}


def test_controls_are_sampled_uniformly_regardless_of_enrollment_length(
    spark, tmp_path
):
    cases = range(1500)
    controls = {f"c{n}": 2019 - 7 * n for n in range(10)}
    visits = [
        (pat_id, f"{year}-03-01")
        for pat_id, start_year in controls.items()
        for year in (start_year, 2021)
    ]
    visits = [*((str(n), "2020-01-01") for n in cases), *visits]
    demographics = {"birth_date": parse_timestamp("1940-01-01"), "sex_c": 1}
    extract = write_extract(
        tmp_path,
        patient=(
            {"pat_id": str(pat_id), **demographics} for pat_id in [*cases, *controls]
        ),
        pat_enc=(make_encounter(n, *visit) for n, visit in enumerate(visits)),
        pat_enc_dx=({"pat_enc_csn_id": n, "icd9_code": "250"} for n in cases),
    )
    match_counts = Counter(
        row.control_pat_id for row in matched_controls(spark, extract).collect()
    )
    assert match_counts.keys() == controls.keys() and all(
        520 < n < 680 for n in match_counts.values()
    )


@pytest.mark.job("population_counts_suppressed")
def test_complementary_suppression_covers_every_dimension(source, run):
    for dimension in COUNT_KEYS:
        suppressed_rows = (row for row in run.rows if row["suppressed"])
        group_counts = Counter(
            tuple(row[key] for key in COUNT_KEYS if key != dimension)
            for row in suppressed_rows
        )
        assert 1 not in group_counts.values()
