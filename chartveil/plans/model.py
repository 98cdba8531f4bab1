"""The research data model: the ten released tables, their fields and their validation rules.

This module defines the column order, types, row ids and constant fields of a release, as well as
the rules used by the conformance check.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.clinical import DIAGNOSIS_CODE_PATTERN
from chartveil.sources.schemas import Schema


@dataclass(frozen=True)
class Field:
    """A released column. If ``constant`` is set, it holds ``value`` in every row."""

    kind: str = "string"
    required: bool = False
    codes: tuple[str, ...] = ()
    pattern: str | None = None
    constant: bool = False
    value: str | None = None


@dataclass(frozen=True)
class ResearchTable:
    """A released table. If ``first_id`` is set, ``key`` is a surrogate key starting at that value."""

    key: str
    fields: Mapping[str, Field]
    first_id: int | None = None

    @property
    def schema(self) -> Schema:
        return {name: field.kind for name, field in self.fields.items()}

    @property
    def content(self) -> list[str]:
        """The field names, excluding constant fields and the surrogate key."""
        surrogate_key = self.key if self.first_id is not None else None
        fields = self.fields.items()
        return [
            name
            for name, field in fields
            if not field.constant and name != surrogate_key
        ]

    def complete(self, df: DataFrame) -> DataFrame:
        """Add the constant fields, ordering unreleased columns before the model's fields."""
        unreleased_columns = [name for name in df.columns if name not in self.fields]
        fields = (
            F.lit(field.value).cast(field.kind).alias(name) if field.constant else name
            for name, field in self.fields.items()
        )
        return df.select(*unreleased_columns, *fields)


# Small-cell suppression: patient counts below this could identify individuals and are not published.
MIN_PUBLISHED_COUNT = 11

# Codes that every value set allows: no information, unknown and other.
NULL_FLAVORS = ("NI", "UN", "OT")


def _coded_field(codes: str, required: bool = True) -> Field:
    return Field(required=required, codes=(*codes.split(), *NULL_FLAVORS))


def _constant_field(value: str) -> Field:
    return Field(required=True, codes=(value,), constant=True, value=value)


def _null_fields(*names: str, kind: str = "string") -> dict[str, Field]:
    """Declare fields that are always null because the extract has no data for them."""
    return dict.fromkeys(names, Field(kind, constant=True))


ID = Field("bigint", required=True)
TIME_OF_DAY = Field(pattern="([01][0-9]|2[0-3]):[0-5][0-9]")
NUMBER_TEXT = Field(pattern=r"-?[0-9]*\.?[0-9]+")
ENCOUNTER_TYPE = _coded_field("AV ED EI IP IS OA")
RANGE_MODIFIER = _coded_field("EQ GE GT LE LT NO")

RESEARCH_TABLES = {
    "demographics": ResearchTable(
        key="patid",
        fields={
            "patid": ID,
            "birth_date": Field("date"),
            "birth_time": TIME_OF_DAY,
            "sex": _coded_field("F M"),
            "hispanic": _coded_field("Y N R"),
            "race": _coded_field("01 02 03 04 05 06 07"),
            "biobank_flag": _constant_field("N"),
            **_null_fields("raw_sex", "raw_hispanic", "raw_race"),
        },
    ),
    "encounter": ResearchTable(
        key="encounterid",
        fields={
            "encounterid": ID,
            "patid": ID,
            "admit_date": Field("date", required=True),
            "admit_time": TIME_OF_DAY,
            "discharge_date": Field("date"),
            "discharge_time": TIME_OF_DAY,
            "providerid": ID,
            "facilityid": Field(required=True),
            "enc_type": ENCOUNTER_TYPE,
            "discharge_disposition": _constant_field("NI"),
            "discharge_status": _constant_field("NI"),
            **_null_fields("drg"),
            "drg_type": _constant_field("NI"),
            "admitting_source": _constant_field("NI"),
            **_null_fields("raw_siteid", "raw_enc_type", "raw_discharge_disposition"),
            **_null_fields(
                "raw_discharge_status", "raw_drg_type", "raw_admitting_source"
            ),
        },
    ),
    "enrollment": ResearchTable(
        key="patid",
        fields={
            "patid": ID,
            "enr_start_date": Field("date", required=True),
            "enr_end_date": Field("date"),
            "chart": _constant_field("Y"),
            "enr_basis": _constant_field("A"),
        },
    ),
    "diagnosis": ResearchTable(
        key="diagnosisid",
        first_id=39_712_445,
        fields={
            "diagnosisid": ID,
            "patid": ID,
            "encounterid": ID,
            "enc_type": ENCOUNTER_TYPE,
            "admit_date": Field("date"),
            "providerid": ID,
            "dx": Field(required=True, pattern=DIAGNOSIS_CODE_PATTERN),
            "dx_type": _constant_field("09"),
            "dx_source": _constant_field("OT"),
            "pdx": _constant_field("X"),
            **_null_fields("raw_dx", "raw_dx_type", "raw_dx_source", "raw_pdx"),
        },
    ),
    "vital": ResearchTable(
        key="vitalid",
        first_id=100_000,
        fields={
            "vitalid": ID,
            "patid": ID,
            "encounterid": ID,
            "measure_date": Field("date", required=True),
            "measure_time": TIME_OF_DAY,
            "vital_source": _constant_field("HC"),
            "ht": Field("double"),
            "wt": Field("double"),
            "diastolic": Field("int"),
            "systolic": Field("int"),
            "original_bmi": Field("double"),
            "bp_position": _constant_field("NI"),
            "smoking": _coded_field("01 02 03 04 05 06 07 08", required=False),
            "tobacco": _coded_field("01 02 03 04 06"),
            "tobacco_type": _coded_field("01 02 03 04 05"),
            **_null_fields("raw_diastolic", "raw_systolic", "raw_bp_position"),
            **_null_fields("raw_smoking", "raw_tobacco"),
        },
    ),
    "death": ResearchTable(
        key="patid",
        fields={
            "patid": ID,
            "death_date": Field("timestamp_ntz", required=True),
            "death_date_impute": _constant_field("N"),
            "death_source": _constant_field("L"),
            "death_match_confidence": _constant_field("E"),
        },
    ),
    "procedures": ResearchTable(
        key="proceduresid",
        first_id=10_000_000,
        fields={
            "proceduresid": ID,
            "patid": ID,
            "encounterid": ID,
            "enc_type": ENCOUNTER_TYPE,
            "admit_date": Field("date"),
            "providerid": ID,
            "px_date": Field("date"),
            "px": Field(required=True),
            "px_type": _coded_field("C1 C2 HC"),
            "px_source": _constant_field("BI"),
            **_null_fields("raw_px", "raw_px_type"),
        },
    ),
    "prescribing": ResearchTable(
        key="prescribingid",
        first_id=25_376_761,
        fields={
            "prescribingid": ID,
            "patid": ID,
            "encounterid": ID,
            "providerid": ID,
            "order_date": Field("date"),
            "order_time": TIME_OF_DAY,
            "start_date": Field("timestamp_ntz"),
            "end_date": Field("timestamp_ntz"),
            "rx_quantity": Field("double"),
            "rx_refills": Field("int"),
            **_null_fields("rx_days_supply", kind="int"),
            "rx_frequency": _coded_field("01 02 03 04 05 06 07 08 09"),
            "rx_basis": _constant_field("NI"),
            "rxnorm_cui": Field(pattern="[0-9]+"),
            **_null_fields("raw_rx_med_name", "raw_rx_frequency", "raw_rxnorm_cui"),
        },
    ),
    "lab_result": ResearchTable(
        key="lab_result_id",
        first_id=10_000_000,
        fields={
            "lab_result_id": ID,
            "patid": ID,
            "encounterid": ID,
            "lab_name": Field(),
            "specimen_source": _constant_field("NI"),
            "lab_loinc": Field(required=True, pattern="[0-9]+-[0-9]"),
            "priority": _constant_field("NI"),
            "result_loc": _constant_field("NI"),
            **_null_fields("lab_px"),
            "lab_px_type": _constant_field("LC"),
            "lab_order_date": Field("timestamp_ntz"),
            "specimen_date": Field("date"),
            "specimen_time": TIME_OF_DAY,
            "result_date": Field("date", required=True),
            "result_time": TIME_OF_DAY,
            "result_qual": _coded_field("BORDERLINE POSITIVE NEGATIVE UNDETERMINED"),
            "result_num": NUMBER_TEXT,
            "result_modifier": _constant_field("NI"),
            "result_unit": Field(),
            "norm_range_low": NUMBER_TEXT,
            "norm_modifier_low": RANGE_MODIFIER,
            "norm_range_high": NUMBER_TEXT,
            "norm_modifier_high": RANGE_MODIFIER,
            "abn_ind": _coded_field("AB AH AL CH CL CR"),
        },
    ),
    "condition": ResearchTable(
        key="conditionid",
        first_id=10_000,
        fields={
            "conditionid": ID,
            "patid": ID,
            "encounterid": ID,
            "report_date": Field("timestamp_ntz"),
            "resolve_date": Field("timestamp_ntz"),
            **_null_fields("onset_date", kind="date"),
            "condition_status": _coded_field("AC RS"),
            "condition": Field(required=True, pattern=DIAGNOSIS_CODE_PATTERN),
            "condition_type": _constant_field("09"),
            "condition_source": _constant_field("HC"),
        },
    ),
}
