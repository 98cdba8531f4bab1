"""Track patients who have withdrawn consent and filter out their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartveil.operators.joins import broadcast_ids_if_small, join_derived
from chartveil.operators.numbering import Materializer
from chartveil.sources.extract import Extract
from chartveil.sources.locations import Location
from chartveil.sources.tables import BatchTable


class WithdrawnPatients:
    """An append-only table of withdrawn patients' source ids, stored in a vault."""

    def __init__(self, vault: Location) -> None:
        self.table = BatchTable(vault / "withdrawn_patients", {"pat_id": "string"})

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")

    def add(self, patients: DataFrame) -> bool:
        """Record ``patients`` as withdrawn and return whether any new ids were appended."""
        new_ids = patients.select("pat_id").subtract(self.read())
        return not new_ids.isEmpty() and self.table.append(
            self.table.next_batch(), new_ids
        )

    def leave_out(
        self,
        df: DataFrame,
        join_key: str,
        patient_lookup: DataFrame | None = None,
        materialize: Materializer | None = None,
    ) -> DataFrame:
        """Remove withdrawn patients' rows with an anti join on ``join_key``.

        If the join key is not ``pat_id``, ``patient_lookup`` maps it to ``pat_id``. When
        ``materialize`` is given, the withdrawn keys are materialized and counted, then broadcast
        if small enough to avoid a shuffle.
        """
        if not self.table.batches():
            return df
        withdrawn_keys = (
            self.read()
            if patient_lookup is None
            else patient_lookup.join(self.read(), "pat_id", "left_semi")
        )
        withdrawn_keys = withdrawn_keys.select(join_key)
        if materialize:
            withdrawn_keys = materialize(withdrawn_keys)
            withdrawn_keys = broadcast_ids_if_small(
                withdrawn_keys, withdrawn_keys.count()
            )
        return join_derived(df, withdrawn_keys, join_key, "left_anti").select(
            *df.columns
        )


def get_encounter_patients(extract: Extract) -> DataFrame:
    return extract.table("pat_enc").select("pat_enc_csn_id", "pat_id")


def get_order_patients(extract: Extract) -> DataFrame:
    orders = extract.table("order_proc").join(
        get_encounter_patients(extract), "pat_enc_csn_id"
    )
    return orders.select("order_proc_id", "pat_id")
