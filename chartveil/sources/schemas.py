"""Declared schemas of the source extract."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]

CLINICAL_TABLES: dict[str, Schema] = {
    "patient": {
        "pat_id": "string",
        "birth_date": "timestamp_ntz",
        "ethnic_group_c": "int",
        "sex_c": "int",
        "death_date": "timestamp_ntz",
        "patient_race_c": "array<int>",
        "loaded_at": "timestamp_ntz",
    },
    "pat_enc": {
        "pat_enc_csn_id": "bigint",
        "pat_id": "string",
        "visit_provider_id": "string",
        "contact_date": "timestamp_ntz",
        "checkin_time": "timestamp_ntz",
        "enc_type_c": "int",
        "height": "string",
        "weight": "double",
        "bp_diastolic": "int",
        "bp_systolic": "int",
        "bmi": "double",
        "loaded_at": "timestamp_ntz",
    },
    "pat_enc_dx": {
        "pat_enc_csn_id": "bigint",
        "icd9_code": "string",
    },
    "social_hx": {
        "pat_enc_csn_id": "bigint",
        "tobacco_user_c": "int",
        "cigarettes_yn": "string",
        "pipes_yn": "string",
        "cigars_yn": "string",
        "snuff_yn": "string",
        "chew_yn": "string",
    },
    "tdl_tran": {
        "tdl_id": "bigint",
        "charge_slip_number": "string",
        "int_pat_id": "string",
        "pat_enc_csn_id": "bigint",
        "cpt_code": "string",
        "orig_service_date": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "arpb_transactions": {
        "tx_id": "bigint",
        "pat_enc_csn_id": "bigint",
        "cpt_code": "string",
        "tx_type_c": "int",
        "loaded_at": "timestamp_ntz",
    },
    "order_med": {
        "order_med_id": "bigint",
        "pat_enc_csn_id": "bigint",
        "medication_id": "bigint",
        "hv_discr_freq_id": "string",
        "ordering_date": "timestamp_ntz",
        "order_start_time": "timestamp_ntz",
        "start_date": "timestamp_ntz",
        "order_inst": "timestamp_ntz",
        "order_end_time": "timestamp_ntz",
        "med_dis_disp_qty": "double",
        "refills": "int",
        "med_link_lines": "array<int>",
    },
    "order_proc": {
        "order_proc_id": "bigint",
        "pat_enc_csn_id": "bigint",
        "ordering_date": "timestamp_ntz",
        "order_type_c": "int",
        "loaded_at": "timestamp_ntz",
    },
    "order_results": {
        "order_proc_id": "bigint",
        "line_no": "int",
        "component_id": "bigint",
        "comp_obs_inst_tm": "timestamp_ntz",
        "result_date": "timestamp_ntz",
        "ord_num_value": "decimal(18,4)",
        "ord_value": "string",
        "reference_unit": "string",
        "reference_low": "string",
        "reference_high": "string",
        "result_flag_c": "int",
        "result_status_c": "int",
        "loaded_at": "timestamp_ntz",
    },
    "problem_list": {
        "problem_list_id": "bigint",
        "problem_ept_csn": "bigint",
        "pat_id": "string",
        "noted_date": "timestamp_ntz",
        "resolved_date": "timestamp_ntz",
        "problem_status_c": "int",
        "icd9_code": "string",
    },
}

MAPPING_TABLES: dict[str, Schema] = {
    "zc_category": {
        "category": "string",
        "code_c": "int",
        "code_name": "string",
        "target_code": "string",
    },
    "code_mapping": {
        "code_set": "string",
        "source_code": "string",
        "source_name": "string",
        "target_code": "string",
    },
}

SOURCE_TABLES = CLINICAL_TABLES | MAPPING_TABLES

# Optional tables stored alongside an extract, required only by the jobs that read them.
NOTICE_TABLES: dict[str, Schema] = {
    "consent_withdrawal": {
        "withdrawal_id": "bigint",
        "pat_id": "string",
        "withdrawn_at": "timestamp_ntz",
    },
}

DECLARED_TABLES = SOURCE_TABLES | NOTICE_TABLES

# Tables with a per-row ingestion timestamp.
TIMESTAMPED_TABLES = tuple(
    name for name, schema in SOURCE_TABLES.items() if "loaded_at" in schema
)

# ID columns that are pseudonymized one-to-one, so their values must be present and unique.
IDENTITY_COLUMNS = {"patient": "pat_id", "pat_enc": "pat_enc_csn_id"}


def get_source_schema(table: str, *columns: str) -> Schema:
    return {name: SOURCE_TABLES[table][name] for name in columns}


def get_text_columns(table: str) -> list[str]:
    return [name for name, dtype in DECLARED_TABLES[table].items() if dtype == "string"]


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
    return spark.range(0).selectExpr(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of string and numeric literals without starting Python workers."""
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(records_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
