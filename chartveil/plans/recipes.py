"""Registry of the plans that build each research table and the source tables they read."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError
from chartveil.functions.pseudonyms import SecretKey
from chartveil.operators.joins import union_all
from chartveil.operators.numbering import Materializer
from chartveil.plans import billing, encounters, orders, patients
from chartveil.plans.identities import VISIT_FIELDS, VISIT_LINK_COLUMNS, Pseudonyms
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.sources.extract import Extract

DEFAULT_SITE = "SITE"


class PlanSpec(NamedTuple):
    """A plan function, its argument names and the source tables it reads.

    Available arguments are ``extract``, ``ids`` (the crosswalks), the written ``encounter_table``,
    ``visits`` (that table with its source ids) and the fields of ``Policy``. A plan may
    defer fields to ``finish``, which runs after row ids are assigned. Hot keys in the ``salted``
    source columns are detected before the plan runs, during extract validation.

    A plan that takes the secret ``key`` partitions its rows by a keyed hash in its final join.
    Columns outside the table's schema are needed only for the audit trail, except for the ``raw``
    columns that ``finish`` reads.
    """

    plan: Callable[..., DataFrame]
    takes: tuple[str, ...]
    reads: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    salted: tuple[tuple[str, str], ...] = ()
    raw: tuple[str, ...] = ()

    def rows(self, plan_args: Mapping[str, object]) -> DataFrame:
        return self.plan(**{name: plan_args[name] for name in self.takes})


ID_ARGS = ("extract", "ids")
VISIT_ARGS = ("extract", "visits")
KEYED_VISIT_ARGS = (*VISIT_ARGS, "key")

PLAN_SPECS = {
    "demographics": PlanSpec(
        patients.demographics, ID_ARGS, ("patient", "zc_category")
    ),
    "encounter": PlanSpec(
        encounters.encounter,
        (*ID_ARGS, "site", "key"),
        ("patient", "pat_enc", "zc_category"),
        salted=(("pat_enc", "pat_enc_csn_id"),),
    ),
    "enrollment": PlanSpec(encounters.enrollment, ("encounter_table", "ids"), ()),
    "diagnosis": PlanSpec(
        encounters.diagnosis,
        KEYED_VISIT_ARGS,
        ("pat_enc_dx",),
        salted=(("pat_enc_dx", "pat_enc_csn_id"),),
    ),
    "vital": PlanSpec(
        encounters.vital,
        KEYED_VISIT_ARGS,
        ("pat_enc", "social_hx", "zc_category"),
        salted=(("social_hx", "pat_enc_csn_id"), ("pat_enc", "pat_enc_csn_id")),
    ),
    "death": PlanSpec(patients.death, ID_ARGS, ("patient",)),
    "prescribing": PlanSpec(
        orders.prescribing,
        KEYED_VISIT_ARGS,
        ("order_med", "code_mapping"),
        salted=(("order_med", "pat_enc_csn_id"),),
    ),
    "lab_result": PlanSpec(
        orders.lab_reports,
        KEYED_VISIT_ARGS,
        ("order_results", "order_proc", "code_mapping"),
        orders.lab_result,
        salted=(("order_results", "order_proc_id"), ("order_proc", "pat_enc_csn_id")),
        raw=orders.RAW_REPORT_COLUMNS,
    ),
    "condition": PlanSpec(
        patients.condition, ID_ARGS, ("problem_list", "patient", "pat_enc")
    ),
}

# The procedures table has one plan spec per billing feed.
BILLING_FEEDS = {
    "facility": PlanSpec(
        billing.facility_procedures,
        (*KEYED_VISIT_ARGS, "strict_slips"),
        ("tdl_tran",),
        salted=(("tdl_tran", "pat_enc_csn_id"),),
    ),
    "professional": PlanSpec(
        billing.professional_procedures,
        KEYED_VISIT_ARGS,
        ("arpb_transactions",),
        salted=(("arpb_transactions", "pat_enc_csn_id"),),
    ),
}


@dataclass(frozen=True)
class Policy:
    """Site-specific settings for a release.

    ``site`` is the facility id of all encounters. ``billing_feeds`` populate the procedures table,
    in the given order. ``strict_slips`` excludes charge slips that span multiple encounters.
    """

    site: str = DEFAULT_SITE
    billing_feeds: tuple[str, ...] = tuple(BILLING_FEEDS)
    strict_slips: bool = False

    def __post_init__(self) -> None:
        valid_feeds = BILLING_FEEDS.keys() & self.billing_feeds
        if not valid_feeds or len(valid_feeds) < len(self.billing_feeds):
            raise ConfigurationError(
                f"Choose from {', '.join(BILLING_FEEDS)}, each at most once."
            )

    def recipes(self, table: str) -> list[PlanSpec]:
        """Return a table's plan specs, in the order in which their rows are assigned ids."""
        if table == "procedures":
            return [BILLING_FEEDS[feed] for feed in self.billing_feeds]
        if table not in PLAN_SPECS:
            raise ConfigurationError(f"There is no research table {table}.")
        return [PLAN_SPECS[table]]


DEFAULT_POLICY = Policy()


class ContentBuilder:
    """Build each research table's expected rows from an extract, without row ids or constant fields."""

    def __init__(
        self,
        extract: Extract,
        ids: Pseudonyms,
        policy: Policy,
        keep: Materializer,
        key: SecretKey | None = None,
    ) -> None:
        encounter_table = keep(encounters.encounter(extract, ids, policy.site))
        self._policy = policy
        self._given = {
            "extract": extract,
            "ids": ids,
            "key": key,
            "encounter_table": encounter_table,
            "visits": encounter_table.select(*VISIT_FIELDS, *VISIT_LINK_COLUMNS),
            **asdict(policy),
        }

    def of(self, table: str) -> DataFrame:
        return union_all(self.parts(table))

    def are_dealt(self, table: str) -> list[bool]:
        """Return whether each of a table's ``parts`` is already partitioned by a keyed hash."""
        is_keyed = self._given["key"] is not None and table != "encounter"
        return [
            is_keyed and "key" in spec.takes for spec in self._policy.recipes(table)
        ]

    def parts(self, table: str) -> list[DataFrame]:
        """Return one DataFrame for each of a table's plan specs."""
        model = RESEARCH_TABLES[table]
        if table == "encounter":
            return [self._given["encounter_table"].select(*model.content)]
        row_id_placeholder = {} if model.first_id is None else {model.key: F.lit(None)}
        return [
            spec.finish(spec.rows(self._given).withColumns(row_id_placeholder)).select(
                *model.content
            )
            for spec in self._policy.recipes(table)
        ]
