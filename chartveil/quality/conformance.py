"""Validate written research tables against the research data model."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.functions.dates import day_of
from chartveil.functions.values import first_match, is_full_match, total
from chartveil.operators.distinct import partial_count_distinct
from chartveil.operators.joins import broadcast_ids_if_small, join_null_safe, union_all
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.release.pipeline import open_release, require_tables
from chartveil.session import run_concurrently
from chartveil.sources.extract import Source
from chartveil.sources.locations import Location, PathLike, ScratchSpace
from chartveil.sources.schemas import create_literal_df, create_empty_df

CHECK_SCHEMA = {"table_name": "string", "column_name": "string", "rule": "string"}
FINDING_SCHEMA = {**CHECK_SCHEMA, "n_violations": "bigint"}
WHOLE_TABLE = "*"

# Rules that dirty source data or code mappings can violate, with the affected columns or tables.
# Any other violation means the tables themselves are corrupt.
SOURCE_VIOLATIONS = {
    "required": (
        *("admit_date", "measure_date", "result_date"),
        *("enc_type", "dx", "condition", "lab_loinc"),
    ),
    "value_set": ("enc_type", "rx_frequency"),
    "format": (
        "dx",
        "condition",
        "lab_loinc",
        "rxnorm_cui",
        "norm_range_low",
        "norm_range_high",
    ),
    "date_order": ("end_date", "result_date", "resolve_date"),
    "known_patient": ("patid",),
}
SOURCE_VIOLATIONS_BY_TABLE = {
    "unique_key": ("demographics",),
    "known_encounter": ("condition",),
    "same_as_encounter": ("condition",),
}

# Encounter fields that are denormalized into other tables.
ENCOUNTER_FIELDS = ("patid", "enc_type", "admit_date", "providerid")

# (start, end) column pairs where the end must not fall on an earlier day than the start.
ORDERED_DATE_PAIRS = {
    "encounter": ("admit_date", "discharge_date"),
    "enrollment": ("enr_start_date", "enr_end_date"),
    "prescribing": ("start_date", "end_date"),
    "lab_result": ("lab_order_date", "result_date"),
    "condition": ("report_date", "resolve_date"),
}

Tables = Mapping[str, DataFrame]


class Rule(NamedTuple):
    """A validation rule for one column, with the aggregate that counts its violations."""

    column_name: str
    rule: str
    n_violations: Column


def release_conformance_check(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Validate all ten research tables before they are shared, writing any that are missing.

    The result has one row per table, column and rule; see ``check_conformance``.
    """
    release = open_release(spark, source, workspace)
    release.run()
    return check_conformance(release.target)


def check_conformance(target: Location) -> DataFrame:
    """Count each rule's violations in the tables under ``target``. The vault is not needed.

    Schema rules: present, declared_type and undeclared_column. Row-level rules: required,
    value_set, format, unfilled and date_order. Key rules: unique_key and consecutive_ids.
    Referential integrity rules: known_patient, known_encounter and same_as_encounter. A failed
    rule's ``status`` is warning if the source data could be the cause, and error otherwise.
    """
    require_tables(target)
    read_results = run_concurrently(
        target.spark, partial(_open, target), RESEARCH_TABLES
    )
    tables = {
        name: df for name, (df, _) in zip(RESEARCH_TABLES, read_results, strict=True)
    }
    static_findings = [finding for _, findings in read_results for finding in findings]
    # Cross-row checks omit tables with no rows to check, so seed each with zero violations.
    static_findings += [
        (name, *check, 0) for name in tables for check in _list_cross_row_checks(name)
    ]
    finding_dfs = [create_literal_df(target.spark, FINDING_SCHEMA, static_findings)]
    finding_dfs += [_check_rows(name, df) for name, df in tables.items()]
    cross_row_dfs = [
        _check_keys(tables),
        _check_patient_references(tables),
        _check_encounter_references(tables),
    ]

    warning_scopes = (
        ("column_name", SOURCE_VIOLATIONS),
        ("table_name", SOURCE_VIOLATIONS_BY_TABLE),
    )
    warning_cases = (
        ((F.col("rule") == rule) & F.col(scope_column).isin(*names), "warning")
        for scope_column, names_by_rule in warning_scopes
        for rule, names in names_by_rule.items()
    )
    severity = first_match(warning_cases, "error")
    return (
        union_all(
            [union_all(finding_dfs).withColumn("applies", F.lit(True)), *cross_row_dfs]
        )
        .groupBy(*CHECK_SCHEMA)
        .agg(
            F.bool_or("applies").alias("applies"),
            F.max("n_rows").alias("n_rows"),
            total("n_violations").alias("n_violations"),
        )
        .filter("applies")
        .select(
            *CHECK_SCHEMA,
            F.max("n_rows").over(Window.partitionBy("table_name")).alias("n_rows"),
            "n_violations",
            F.when(F.col("n_violations") == 0, "passed")
            .otherwise(severity)
            .alias("status"),
        )
    )


def _open(target: Location, name: str) -> tuple[DataFrame, list[tuple]]:
    """Read a table and validate its schema. Missing or wrongly typed columns are read as null."""
    schema = RESEARCH_TABLES[name].schema
    location = target / name
    if not location.is_finished():
        return create_empty_df(target.spark, schema), [
            (name, WHOLE_TABLE, "present", 1)
        ]
    df = target.spark.read.parquet(location.path)
    actual_types = dict(df.dtypes)
    mismatched = {
        column for column, dtype in schema.items() if actual_types.get(column) != dtype
    }
    findings = [(name, WHOLE_TABLE, "present", 0)]
    findings += [
        (name, column, "declared_type", int(column in mismatched)) for column in schema
    ]
    findings += [
        (name, column, "undeclared_column", 1)
        for column in actual_types.keys() - schema
    ]
    select_exprs = (
        f"CAST(NULL AS {dtype}) AS {column}" if column in mismatched else column
        for column, dtype in schema.items()
    )
    return df.selectExpr(*select_exprs), findings


def _list_cross_row_checks(name: str) -> Iterator[tuple[str, str]]:
    model = RESEARCH_TABLES[name]
    yield model.key, "unique_key"
    if model.first_id is not None:
        yield model.key, "consecutive_ids"
    if name != "demographics":
        yield "patid", "known_patient"
    if name != "encounter" and "encounterid" in model.fields:
        yield "encounterid", "known_encounter"
        for column in model.fields.keys() & ENCOUNTER_FIELDS:
            yield column, "same_as_encounter"


def _check_rows(name: str, df: DataFrame) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("n_rows"), _aggregate_findings(_build_row_rules(name))
    )
    return counts.select(F.lit(name).alias("table_name"), "n_rows", _explode_findings())


def _build_row_rules(name: str) -> Iterator[Rule]:
    for column, field in RESEARCH_TABLES[name].fields.items():
        if field.required:
            yield Rule(column, "required", F.count_if(F.isnull(column)))
        if field.codes:
            yield Rule(
                column, "value_set", F.count_if(~F.col(column).isin(*field.codes))
            )
        if field.pattern:
            yield Rule(
                column, "format", F.count_if(~is_full_match(column, field.pattern))
            )
        if field.constant and field.value is None:
            yield Rule(column, "unfilled", F.count(column))
    if name in ORDERED_DATE_PAIRS:
        start_column, end_column = ORDERED_DATE_PAIRS[name]
        yield Rule(
            end_column,
            "date_order",
            F.count_if(day_of(end_column) < day_of(start_column)),
        )


def _check_keys(tables: Tables) -> DataFrame:
    """Count duplicate keys and ID sequence errors (duplicates, gaps or a wrong starting value)."""
    keys = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.lit(model.key).alias("column_name"),
            (F.col(model.key) - (model.first_id or 0)).alias("place"),
        )
        for name, model in RESEARCH_TABLES.items()
    )
    n_duplicates = F.sum("n_keys") - F.sum("n_distinct")
    n_sequence_errors = (
        F.max("last") - F.min("first") + 1 - F.sum("n_distinct") + F.abs(F.min("first"))
    )
    group_keys = ["table_name", "column_name"]
    bounds = F.min("place").alias("first"), F.max("place").alias("last")
    return (
        partial_count_distinct(
            keys, group_keys, "place", F.count("place").alias("n_keys"), *bounds
        )
        .groupBy(group_keys)
        .agg(
            n_duplicates.alias("unique_key"),
            (n_duplicates + n_sequence_errors).alias("consecutive_ids"),
        )
        .unpivot(group_keys, None, "rule", "n_violations")
    )


def _check_patient_references(tables: Tables) -> DataFrame:
    return (
        _references(tables, "demographics", "patid")
        .join(tables["demographics"].select("patid").distinct(), "patid", "left_anti")
        .groupBy("table_name")
        .agg(_aggregate_findings([Rule("patid", "known_patient", F.sum("count"))]))
        .select("table_name", _explode_findings())
    )


def _check_encounter_references(tables: Tables) -> DataFrame:
    """Compare child rows with their parent encounter, only for encounters that may mismatch."""
    tables = {name: df for name, df in tables.items() if "encounterid" in df.columns}
    suspect_ids = ScratchSpace(tables["encounter"].sparkSession).keep(
        _find_suspect_encounters(tables)
    )
    suspect_ids = broadcast_ids_if_small(suspect_ids, suspect_ids.count())
    tables = {
        name: join_null_safe(df, suspect_ids, ["encounterid"], "left_semi")
        for name, df in tables.items()
    }
    parent, n_rows = F.col("hub"), F.col("count")
    rules = [
        Rule("encounterid", "known_encounter", F.sum(F.when(parent.isNull(), n_rows)))
    ]
    for column in ENCOUNTER_FIELDS:
        is_mismatch = parent.isNotNull() & ~parent[column].eqNullSafe(F.col(column))
        rules.append(
            Rule(column, "same_as_encounter", F.sum(F.when(is_mismatch, n_rows)))
        )
    parent_fields = F.min(F.struct(*ENCOUNTER_FIELDS)).alias("hub")
    return (
        _references(tables, "encounter", "encounterid", *ENCOUNTER_FIELDS)
        .join(
            tables["encounter"].groupBy("encounterid").agg(parent_fields),
            "encounterid",
            "left",
        )
        .groupBy("table_name")
        .agg(_aggregate_findings(rules))
        .select("table_name", _explode_findings())
    )


def _find_suspect_encounters(tables: Tables) -> DataFrame:
    """Return encounter IDs that are unknown or whose rows may have inconsistent encounter fields.

    This needs a single shuffle, in which each task writes one numeric row per encounter.
    """
    encoded = union_all(
        df.select(
            "encounterid",
            F.lit(name == "encounter").alias("is_hub"),
            *(
                _encode_as_number(column)
                for column in ENCOUNTER_FIELDS
                if column in df.columns
            ),
        )
        for name, df in tables.items()
    )
    conditions = [F.isnull("encounterid"), ~F.bool_or("is_hub")]
    conditions += [
        (F.min(name) != F.max(name)) | (F.min(name) < 0) for name in ENCOUNTER_FIELDS
    ]
    flagged = encoded.groupBy("encounterid").agg(
        reduce(operator.or_, conditions).alias("is_doubtful")
    )
    return flagged.filter("is_doubtful").select("encounterid")


def _encode_as_number(column: str) -> Column:
    """Encode expected values as distinct positive numbers, null as 0 and anything else as -1."""
    field = RESEARCH_TABLES["encounter"].fields[column]
    encoded = F.col(column)
    if field.codes:
        encoded = F.array_position(F.lit(list(field.codes)), encoded)
    elif field.kind == "date":
        encoded = F.unix_date(encoded)
    return (
        F.when(F.isnull(column), 0)
        .when(encoded > 0, encoded)
        .otherwise(-1)
        .alias(column)
    )


def _references(tables: Tables, parent: str, key: str, *copied: str) -> DataFrame:
    """Count rows referencing ``parent`` by table and value, to reduce join skew from hot keys."""
    child_rows = union_all(
        df.select(
            F.lit(name).alias("table_name"), key, *set(copied).intersection(df.columns)
        )
        for name, df in tables.items()
        if name != parent and key in df.columns
    )
    return child_rows.groupBy("table_name", key, *copied).count()


def _aggregate_findings(rules: Iterable[Rule]) -> Column:
    """Count the violations of all ``rules`` in a single aggregate expression."""
    column_names, rule_names, violation_counts = zip(*rules, strict=True)
    arrays = (
        F.lit(list(column_names)),
        F.lit(list(rule_names)),
        F.array(*violation_counts),
    )
    return F.arrays_zip(*arrays).alias("findings")


def _explode_findings() -> Column:
    return F.inline("findings").alias(*Rule._fields)
