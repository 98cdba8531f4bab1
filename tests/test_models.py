"""Tests for the ML models, including their accuracy on held-out data."""

from collections import Counter
from decimal import Decimal
from statistics import mean

import numpy as np
import pytest

from chartveil.models.encounter_types import encounter_type_imputation
from chartveil.models.lab_mappings import lab_mapping_suggestions
from chartveil.models.mortality import mortality_risk
from chartveil.models.segments import patient_segments
from tests.support.extracts import (
    parse_timestamp,
    make_category_rows,
    read_table,
    make_encounter,
    write_extract,
)
from tests.support.results import (
    assert_one_to_one,
    assert_same_rows,
    column,
    select_columns,
    query_extract,
    collect_rows,
    run_statement,
)


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.job("encounter_type_imputation")
def test_every_non_training_encounter_gets_a_type_seen_in_training(source, run):
    encounters = run_statement(source, "typed_encounters")
    labels = {row["known_type"] for row in encounters if row["is_training"]}
    non_training = [row for row in encounters if not row["is_training"]]
    columns = ("pat_enc_csn_id", "known_type")
    assert_same_rows(
        select_columns(run.rows, *columns), select_columns(non_training, *columns)
    )
    assert all(
        row["predicted_type"] in labels and 0 < row["confidence"] <= 1
        for row in run.rows
    )


def test_encounter_type_accuracy_meets_check_in_and_weight_baseline(spark, sample):
    encounters = run_statement(sample, "typed_encounters")
    counts = Counter(
        (row["signs"], row["known_type"]) for row in encounters if row["is_training"]
    )
    majority_types = dict(pair for pair, _ in reversed(counts.most_common()))
    held_out = [
        row for row in encounters if row["known_type"] and not row["is_training"]
    ]
    baseline = mean(
        majority_types[row["signs"]] == row["known_type"] for row in held_out
    )

    rows = collect_rows(
        encounter_type_imputation(spark, sample).dropna(subset="known_type")
    )
    accuracy = mean(row["predicted_type"] == row["known_type"] for row in rows)
    assert accuracy >= baseline
    assert mean(column(rows, "confidence")) == pytest.approx(accuracy, abs=0.05)


@pytest.mark.parametrize(
    ("trained_on", "proposal"), [([], (None, None)), ([1, 1], ("AV", 1.0))]
)
def test_imputation_with_empty_or_single_class_training_set(
    spark, tmp_path, trained_on, proposal
):
    training = [
        make_encounter(csn, "a", "2020-01-01", enc_type_c=code)
        for csn, code in enumerate(trained_on)
    ]
    encounters = [*training, make_encounter(9, "a", "2023-01-01", enc_type_c=2)]
    extract = write_extract(
        tmp_path, pat_enc=encounters, zc_category=make_category_rows()
    )
    assert encounter_type_imputation(spark, extract).collect() == [(9, "IP", *proposal)]


@pytest.mark.job("mortality_risk")
def test_every_eligible_patient_gets_a_risk_score(source, run):
    eligible = run_statement(source, "patients_at_risk")
    assert_same_rows(
        select_columns(run.rows, "pat_id", "died"),
        select_columns(eligible, "pat_id", "died"),
    )
    assert all(0 <= row["risk"] <= 1 for row in run.rows)


def test_risk_meets_age_baseline_auc_and_is_roughly_calibrated(spark, test_data):
    extract = test_data / "sf0.1"
    rows = collect_rows(mortality_risk(spark, extract))
    ages = {
        row["pat_id"]: row["age_in_days"]
        for row in run_statement(extract, "patients_at_risk")
    }
    died = column(rows, "died")
    baseline_auc = area_under_curve([ages[row["pat_id"]] for row in rows], died)
    assert sum(died) >= 100
    assert area_under_curve(column(rows, "risk"), died) >= baseline_auc - 0.01
    assert 0.5 < mean(column(rows, "risk")) / mean(died) < 2


def test_patients_with_identical_features_get_the_base_rate(spark, tmp_path):
    deaths = {
        "a": parse_timestamp("2021-01-01"),
        "b": None,
        "c": parse_timestamp("2023-12-31 23:59"),
    }
    dob = parse_timestamp("1950-01-01")
    extract = write_extract(
        tmp_path,
        patient=(
            {"pat_id": pat_id, "birth_date": dob, "death_date": deaths[pat_id]}
            for pat_id in deaths
        ),
        pat_enc=(
            make_encounter(csn, pat_id, "2019-01-01")
            for csn, pat_id in enumerate(deaths)
        ),
    )
    risks = sorted(mortality_risk(spark, extract).collect())
    base_rate = pytest.approx(1 / 3, abs=1e-4)
    assert risks == [("b", base_rate, False), ("c", base_rate, True)]


def test_rare_diagnosis_affects_risk_score(spark, tmp_path):
    patient_ids = range(400)
    deceased_ids = range(40)
    rare_dx_ids = [0, 1, 2, 399]
    extract = write_extract(
        tmp_path,
        patient=(
            {
                "pat_id": str(n),
                "birth_date": parse_timestamp("1950-01-01"),
                "death_date": death_date,
            }
            for n in patient_ids
            for death_date in [
                parse_timestamp("2021-01-01") if n in deceased_ids else None
            ]
        ),
        pat_enc=(
            make_encounter(n, str(n), "2021-06-01" if n >= 398 else "2019-06-01")
            for n in patient_ids
        ),
        pat_enc_dx=(
            {"pat_enc_csn_id": n, "icd9_code": "162" if n in rare_dx_ids else "401"}
            for n in patient_ids
        ),
    )
    risks = dict(mortality_risk(spark, extract).select("pat_id", "risk").collect())
    assert risks["399"] > 1.1 * risks["398"]


def test_risk_has_no_data_leakage_from_prediction_window(spark, sample, tmp_path):
    cutoff = parse_timestamp("2022-01-01")
    tables = {
        name: read_table(sample / f"{name}.parquet") for name in ("patient", "pat_enc")
    }
    for patient in tables["patient"]:
        if not patient["death_date"] or patient["death_date"] >= cutoff:
            patient["death_date"] = None if patient["death_date"] else cutoff
    tables["pat_enc"] = [
        row for row in tables["pat_enc"] if (row["contact_date"] or cutoff) < cutoff
    ]
    write_extract(
        tmp_path, pat_enc_dx=read_table(sample / "pat_enc_dx.parquet")[::-1], **tables
    )
    original_risks, perturbed_risks = (
        dict(mortality_risk(spark, extract).select("pat_id", "risk").collect())
        for extract in (sample, tmp_path)
    )
    assert perturbed_risks == original_risks


@pytest.mark.job("lab_mapping_suggestions")
def test_every_frequent_component_gets_a_suggestion_from_another_component(source, run):
    columns = ("component_id", "n_values", "known_target")
    assert_same_rows(
        select_columns(run.rows, *columns),
        select_columns(run_statement(source, "lab_components"), *columns),
    )
    targets = {
        row["component_id"]: row["known_target"]
        for row in run.rows
        if row["known_target"]
    }
    for row in run.rows:
        assert row["similar_component"] != row["component_id"]
        assert row["suggested_target"] == targets[row["similar_component"]]


def test_suggestion_accuracy_meets_nearest_median_baseline(spark, test_data):
    extract = test_data / "sf0.1"
    mapped = [
        row for row in run_statement(extract, "lab_components") if row["known_target"]
    ]
    target_counts = Counter(column(mapped, "known_target"))

    def find_nearest(component):
        candidates = (other for other in mapped if other is not component)
        return min(
            candidates, key=lambda other: abs(other["median"] - component["median"])
        )

    shared_target_rows = [
        row for row in mapped if target_counts[row["known_target"]] > 1
    ]
    baseline = mean(
        find_nearest(row)["known_target"] == row["known_target"]
        for row in shared_target_rows
    )
    rows = collect_rows(lab_mapping_suggestions(spark, extract))
    eval_rows = [row for row in rows if target_counts[row["known_target"]] > 1]
    assert len(eval_rows) >= 30
    assert (
        mean(row["suggested_target"] == row["known_target"] for row in eval_rows)
        >= baseline
    )


def test_the_only_mapped_component_gets_no_suggestion(spark, tmp_path):
    base_result = {
        "order_proc_id": 1,
        "line_no": 1,
        "result_status_c": 3,
        "ord_num_value": Decimal(5),
    }
    results = [
        {**base_result, "component_id": component_id}
        for component_id in [1] * 30 + [2] * 30 + [3] * 29
    ]
    mappings = [
        {"code_set": "loinc", "source_code": code, "target_code": "1-1"}
        for code in "13"
    ]
    extract = write_extract(tmp_path, order_results=results, code_mapping=mappings)
    suggestions = sorted(lab_mapping_suggestions(spark, extract).collect())
    assert suggestions == [(1, 30, "1-1", None, None), (2, 30, None, 1, "1-1")]


@pytest.mark.job("patient_segments")
def test_every_patient_is_in_one_segment(source, run):
    assert_same_rows(
        select_columns(run.rows, "pat_id"),
        query_extract(source, "SELECT pat_id FROM patient"),
    )
    sizes = {row["segment"]: row["segment_size"] for row in run.rows}
    assert sizes == Counter(column(run.rows, "segment"))


def test_segments_recover_synthetic_clusters_and_report_their_traits(spark, tmp_path):
    dx_categories = ["250", "401", "496"]
    patient_ids = range(90)
    extract = write_extract(
        tmp_path,
        patient=[{"pat_id": "never seen"}, *({"pat_id": str(n)} for n in patient_ids)],
        pat_enc=(make_encounter(n, str(n), None) for n in patient_ids),
        pat_enc_dx=(
            {"pat_enc_csn_id": n, "icd9_code": code}
            for n in patient_ids
            for code in (f"{dx_categories[n % 3]}.0", f"V{n:02}", None)
        ),
        order_med=(
            {"order_med_id": n, "pat_enc_csn_id": n, "medication_id": n % 3}
            for n in patient_ids
        ),
    )
    rows = collect_rows(patient_segments(spark, extract, n_segments=3))
    assert [row["pat_id"] for row in rows if row["segment"] == 0] == ["never seen"]
    labelled_rows = [
        {**row, "group": int(row["pat_id"]) % 3} for row in rows if row["segment"]
    ]
    assert_one_to_one(labelled_rows, "group", "segment")
    for row in labelled_rows:
        assert row["segment_traits"].startswith(
            f"dx {dx_categories[row['group']]}, rx {row['group']}"
        )
