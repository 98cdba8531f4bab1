"""Test that rows are compared with their encounter only when the pre-check is inconclusive."""

from datetime import date

from chartveil.quality import conformance

DAY = date(2020, 1, 1)
COLUMNS = "encounterid bigint, patid bigint, enc_type string, admit_date date, providerid bigint"


def test_compares_only_suspect_encounters_and_finds_all_violations(spark, monkeypatch):
    valid_rows = [(1, 5, "AV", DAY, 9), (2, 5, None, None, 9)]
    parent_child_pairs = [
        ((3, 5, "AV", DAY, 9), (3, 5, None, DAY, 9)),
        ((4, 5, "XX", DAY, 9), (4, 5, "YY", DAY, 9)),
        ((5, 5, "AV", date(1960, 1, 1), 9), (5, 5, "AV", date(1961, 1, 1), 9)),
        ((6, 5, "AV", DAY, 0), (6, 5, "AV", DAY, None)),
        ((7, 5, "XX", DAY, 9), (7, 5, "XX", DAY, 9)),
        ((8, 5, "AV", DAY, 9), (9, 5, "AV", DAY, 9)),
        ((None, 5, "AV", DAY, 9), (None, 5, "AV", DAY, 9)),
    ]
    parent_rows, child_rows = zip(*parent_child_pairs, strict=True)
    tables = {
        "encounter": spark.createDataFrame([*valid_rows, *parent_rows], COLUMNS),
        "diagnosis": spark.createDataFrame([*valid_rows, *child_rows] * 2, COLUMNS),
        "vital": spark.createDataFrame(
            [(1, 5), (8, 5), (8, 6)], "encounterid long, patid long"
        ),
    }
    compared_ids = set()
    references = conformance._references

    def spy_references(*args):
        counts_df = references(*args)
        compared_ids.update(row.encounterid for row in counts_df.collect())
        return counts_df

    monkeypatch.setattr(conformance, "_references", spy_references)
    violations = (
        conformance._check_encounter_references(tables)
        .filter("n_violations > 0")
        .collect()
    )
    assert compared_ids == {3, 4, 5, 6, 7, 8, 9, None}
    assert {
        row for row in violations if row.column_name in tables[row.table_name].columns
    } == {
        ("diagnosis", "encounterid", "known_encounter", 4),
        ("diagnosis", "enc_type", "same_as_encounter", 4),
        ("diagnosis", "admit_date", "same_as_encounter", 2),
        ("diagnosis", "providerid", "same_as_encounter", 2),
        ("vital", "patid", "same_as_encounter", 1),
    }
