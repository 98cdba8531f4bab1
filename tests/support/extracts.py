"""Small test extracts. All patients, IDs and values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartveil.functions.demographics import HISPANIC_CODES, RACE_CODES
from chartveil.functions.labs import HIGH_BOUNDS
from chartveil.sources.schemas import DECLARED_TABLES, SOURCE_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}

NAN, INFINITY = float("nan"), float("inf")


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write a source table as Parquet. Omitted columns are null, except for ``loaded_at``."""
    columns = DECLARED_TABLES[name].items()
    schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
    rows_with_defaults = [
        {"loaded_at": parse_timestamp("2020-01-01"), **row} for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)


def write_extract(extract_dir: Path, **tables: Iterable[Mapping]) -> Path:
    """Write an extract, creating empty tables for any that are omitted."""
    for name in DECLARED_TABLES:
        write_table(extract_dir / f"{name}.parquet", name, tables.get(name, ()))
    return extract_dir


def read_table(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def make_encounter(
    csn: int, pat_id: str | None, date_str: str | None, **overrides: object
) -> dict:
    """Build an encounter row with a default provider."""
    return {
        "pat_enc_csn_id": csn,
        "pat_id": pat_id,
        "visit_provider_id": "dr",
        "contact_date": date_str and parse_timestamp(date_str),
        **overrides,
    }


def make_category_rows() -> list[dict]:
    """Build category lookup rows covering every known label, plus null and unknown labels."""
    labels = {
        "sex": ["Female", "Male", "female", None],
        "ethnic_group": [*HISPANIC_CODES, "Not Hispanic", None],
        "patient_race": [*RACE_CODES, "ASIAN", ""],
        "tobacco_user": ["Yes", "Never", "Not Asked", "Quit", "Passive", "quit", None],
    }
    enc_types = {1: "AV", 2: "IP", 3: "EI", 4: "ED", 5: None, 6: "", None: "UN"}
    return [
        *(
            {"category": category, "code_c": code, "code_name": label}
            for category, names in labels.items()
            for code, label in enumerate(names, start=1)
        ),
        {"category": "sex", "code_c": None, "code_name": "Male"},
        *(
            {"category": "enc_type", "code_c": c, "target_code": t}
            for c, t in enc_types.items()
        ),
    ]


def make_mapping_rows() -> list[dict]:
    """Build code mapping rows with duplicates, one-to-many mappings and unmatched codes."""
    entries = [
        ("loinc", "1001", "Glucose", "2345-7"),
        ("loinc", "1002", "Sodium", "2951-2"),
        ("loinc", "1002", "Sodium", "2951-2"),
        ("loinc", "1002", "", "2947-0"),
        ("loinc", "1003", None, None),
        ("loinc", "01004", "Padded", "1111-1"),
        ("loinc", None, "No code", "2222-2"),
        ("rxnorm", "1", "Drug one", "111"),
        ("rxnorm", "2", "Drug two", "222"),
        ("rxnorm", "2", "Drug two", "223"),
        ("rxnorm", "3", "Drug three", ""),
        ("rxnorm", "4.0", "Drug four", "444"),
        ("rxnorm", "99", "Unused", "991"),
        ("rxnorm", "99", "Unused", None),
        ("frequency", "daily", "Daily", "01"),
        ("frequency", "prn", "As needed", "09"),
        ("frequency", "prn", "As needed", None),
        ("frequency", "", "Empty", "02"),
        ("frequency", "", "Empty", "03"),
        ("other", "1001", "Another code set", "9999-9"),
        ("other", "1001", "Another code set", "9999-9"),
    ]
    return [
        dict(zip(SOURCE_TABLES["code_mapping"], entry, strict=True))
        for entry in entries
    ]


# Timestamps at day, year, leap day, epoch and daylight saving time boundaries.
EDGE_CASE_TIMESTAMPS = [
    parse_timestamp("2020-01-01"),
    parse_timestamp("2020-02-29 23:59:59.999999"),
    parse_timestamp("2021-03-14 02:30"),
    parse_timestamp("2021-11-07 01:30"),
    parse_timestamp("2021-12-31 23:59:59.999999"),
    parse_timestamp("2022-01-01"),
    parse_timestamp("1969-12-31 23:59:59.500000"),
]

# Synthetic test values, both valid and deliberately malformed.
HEIGHTS = [
    "5' 4.5\"",
    "6' 0",
    "0' 0\"",
    "5'4\"",
    "64in",
    "5'  4\"",
    "5' 4\"\n",
    "٥' 4\"",
    " ",
    "",
]
DIAGNOSES = [
    "250.00",
    "250.41",
    "401.9",
    "428.0",
    "162.9",
    "197.0",
    "E812.0",
    "V10",
    "25",
]
BAD_DIAGNOSES = [
    " 401.9",
    "v10.1",
    "25000",
    "250.00, 401.9;",
    "E8120",
    "401.9\n",
    "😀😀😀😀",
    "",
]
PROCEDURES = ["99213", "99214", "0001F", "+0001T", "J1234", "V1234"]
BAD_PROCEDURES = ["W1234", "j1234", "99213 ", "99213\n", "９９２１３", "+99213", ""]
LAB_NUMBERS = [
    "0",
    "0.5",
    "-7.25",
    "100",
    "139.9999",
    "140",
    "1e-4",
    "9999999",
    "9999999",
    "1e13",
]
LAB_WORDS = ["POSITIVE", "negative", "Borderline", " POSITIVE", 'see "note"\nbelow', ""]
UNITS = ["Thousand cells", "Thousand/uL", "Units/Units", "MCG", "mcg", " ", ""]
LOW_BOUNDS = [
    "0.5",
    "100",
    "-8",
    "> OR = 5",
    "< OR =5",
    "<5",
    ">=5",
    "O<R 5",
    "<",
    " 5\t",
    "",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate a few hundred rows per table with many nulls, ties, duplicates and orphaned keys."""
    rng = random.Random(seed)
    pat_ids = [f"P{i}" for i in range(60)] + ["p1", "P1 ", "Ｐ", "😀"]
    csns = range(-3, 400)

    def choice_or_null(*values: object) -> object:
        return None if rng.random() < 0.1 else rng.choice(values)

    def random_loaded_at() -> datetime:
        if rng.random() < 0.2:
            return rng.choice(EDGE_CASE_TIMESTAMPS[:-1])
        days = rng.choice([0, 1, 7, 8, 30, 31, 365, 366, 400, 730, 731, 760, 1100])
        return parse_timestamp("2020-01-01") + timedelta(
            days=days, minutes=rng.choice([0, 0, 0, 877])
        )

    def random_timestamp() -> datetime | None:
        return choice_or_null(
            random_loaded_at(),
            random_loaded_at(),
            random_loaded_at(),
            rng.choice(EDGE_CASE_TIMESTAMPS),
        )

    def random_pat_id() -> str | None:
        return choice_or_null(*pat_ids, *["P0"] * 20, "unregistered", "")

    def random_csn() -> int:
        return 0 if rng.random() < 0.25 else rng.randrange(csns.start, csns.stop + 10)

    def random_diagnosis() -> str | None:
        return choice_or_null(*DIAGNOSES * 3, *BAD_DIAGNOSES)

    def random_procedure() -> str | None:
        return choice_or_null(*PROCEDURES * 3, *BAD_PROCEDURES)

    def make_charge(tdl_id: int) -> tuple:
        slip = rng.randrange(300)
        billed_pat_id = (
            random_pat_id() if rng.random() < 0.05 else pat_ids[slip % len(pat_ids)]
        )
        slip_number = choice_or_null(*[str(slip)] * 20, f"0{slip}", "")
        return (
            tdl_id,
            slip_number,
            billed_pat_id,
            choice_or_null(random_csn()),
            random_procedure(),
            random_timestamp(),
            random_loaded_at(),
        )

    def make_lab_result() -> tuple:
        return (
            rng.choice([0, rng.randrange(160), rng.randrange(160)]),
            rng.randrange(3),
            choice_or_null(1001, 1001, 1002, 1003, 1004),
            random_timestamp(),
            random_timestamp(),
            choice_or_null(*map(Decimal, LAB_NUMBERS)),
            choice_or_null(*LAB_WORDS),
            choice_or_null(*UNITS),
            choice_or_null(*LOW_BOUNDS),
            choice_or_null(*HIGH_BOUNDS, *["100", "0.5", "140"] * 2, " >60", ""),
            choice_or_null(*range(1, 9)),
            choice_or_null(3, 3, 3, 3, 3, 2, 4, 5, 9),
            random_loaded_at(),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 10)

    rows = {
        "patient": [
            (
                pat_id,
                choice_or_null(
                    *[parse_timestamp("1950-06-01 14:37")] * 6,
                    parse_timestamp("1952-01-01"),
                    parse_timestamp("1800-01-01"),
                    random_timestamp(),
                ),
                choice_or_null(*[5] * 9, *range(1, 8)),
                choice_or_null(*[1] * 6, *range(1, 6)),
                choice_or_null(None, None, random_timestamp()),
                choice_or_null(
                    [choice_or_null(*range(1, 15)) for _ in range(rng.randrange(4))]
                ),
                random_loaded_at(),
            )
            for pat_id in pat_ids
        ],
        "pat_enc": [
            (
                csn,
                random_pat_id(),
                choice_or_null("dr", "dr", "Dr", "dr ", " ", ""),
                random_timestamp(),
                choice_or_null(None, random_timestamp()),
                choice_or_null(*range(1, 8)),
                choice_or_null(*HEIGHTS),
                choice_or_null(2400.0, 2400.0, 150.0, 0.0, -0.0, -16.0, NAN, INFINITY),
                choice_or_null(80, 120),
                choice_or_null(120, 0),
                choice_or_null(25.3, 40.0, NAN, -INFINITY),
                random_loaded_at(),
            )
            for csn in csns
        ],
        "pat_enc_dx": add_duplicates(
            [(random_csn(), random_diagnosis()) for _ in range(1500)]
        ),
        "social_hx": add_duplicates(
            [
                (
                    random_csn(),
                    choice_or_null(*range(1, 9)),
                    *(choice_or_null(*"YNNNNy", "Y ", "") for _ in range(5)),
                )
                for _ in range(300)
            ]
        ),
        "tdl_tran": [make_charge(tdl_id) for tdl_id in rng.sample(range(700), 700)],
        "arpb_transactions": [
            (
                tx_id,
                choice_or_null(random_csn()),
                random_procedure(),
                choice_or_null(1, 1, 1, 2, 3),
                random_loaded_at(),
            )
            for tx_id in range(400)
        ],
        "order_med": [
            (
                order_med_id,
                choice_or_null(random_csn()),
                choice_or_null(1, 2, 3, 4),
                choice_or_null("daily", "prn", "Daily", ""),
                random_timestamp(),
                *(choice_or_null(None, random_timestamp()) for _ in range(3)),
                choice_or_null(
                    *(random_timestamp() for _ in range(30)),
                    parse_timestamp("9999-12-31"),
                ),
                choice_or_null(30.0, -1.5, NAN),
                choice_or_null(0, 3),
                choice_or_null([1], [1], [1, 2], [None], []),
            )
            for order_med_id in range(400)
        ],
        "order_proc": [
            (
                order_id,
                choice_or_null(random_csn()),
                random_timestamp(),
                choice_or_null(7, 7, 61, 5) if order_id else 7,
                random_loaded_at(),
            )
            for order_id in range(150)
        ],
        "order_results": add_duplicates([make_lab_result() for _ in range(1500)]),
        "problem_list": [
            (
                problem_id,
                choice_or_null(random_csn()),
                random_pat_id(),
                random_timestamp(),
                random_timestamp(),
                choice_or_null(1, 2, 3, 4),
                random_diagnosis(),
            )
            for problem_id in range(200)
        ],
        "consent_withdrawal": [
            (1, "P3", parse_timestamp("2023-12-31 23:59")),
            (2, "P3", parse_timestamp("2024-06-01")),
            (3, "P4", parse_timestamp("2024-01-01")),
            (4, "P1 ", None),
            (5, "P0", None),
            (6, "unregistered", None),
            (7, "", None),
            (8, None, None),
        ],
    }
    tables = {
        name: [dict(zip(DECLARED_TABLES[name], row, strict=True)) for row in table]
        for name, table in rows.items()
    }
    return {
        **tables,
        "zc_category": make_category_rows(),
        "code_mapping": make_mapping_rows(),
    }
