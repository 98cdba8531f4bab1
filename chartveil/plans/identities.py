"""Crosswalks and joins that link source rows to their pseudonymized ids in a release."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

# Encounter fields that other tables inherit, and the columns linking an encounter to the source.
VISIT_FIELDS = (
    "encounterid",
    "patid",
    "providerid",
    "enc_type",
    "admit_date",
    "admit_time",
)
VISIT_LINK_COLUMNS = ("pat_enc_csn_id", "pat_id", "date_shift")


class Pseudonyms(NamedTuple):
    """The three id crosswalks. An inner join to one maps the id and drops unmatched rows."""

    patients: DataFrame
    encounters: DataFrame
    providers: DataFrame


def link_visits_to_source(
    encounter_table: DataFrame, ids: Pseudonyms, links: DataFrame | None = None
) -> DataFrame:
    """Return the released encounters with their source ids and their patient's date shift.

    Joining source rows to the result on ``pat_enc_csn_id`` de-identifies them in a single step.
    Pass the ``links`` saved when the table was written to avoid joining two crosswalks.
    """
    visits = encounter_table.select(*VISIT_FIELDS)
    if links is None:
        return visits.join(ids.patients, "patid").join(ids.encounters, "encounterid")
    return visits.join(links.select("encounterid", *VISIT_LINK_COLUMNS), "encounterid")
