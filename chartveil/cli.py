"""Turn hospital record extracts into de-identified research tables, and check both."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.errors import ChartveilError, ConfigurationError
from chartveil.jobs import INCREMENTAL_TABLES, JOB_GROUPS, JOBS, STREAMS, Job
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.plans.recipes import DEFAULT_SITE, Policy
from chartveil.quality.comparison import compare_releases
from chartveil.quality.conformance import check_conformance
from chartveil.quality.date_audit import audit_release
from chartveil.quality.offset_recovery import (
    AUDITED_DATES,
    estimate_offsets,
    compute_recovery_rates,
)
from chartveil.release.crosswalks import Vault
from chartveil.release.pipeline import Release
from chartveil.release.withdrawals import withdraw as withdraw_patients
from chartveil.release.withdrawals import withdrawn_patients
from chartveil.session import build_session
from chartveil.sources.extract import Extract
from chartveil.sources.locations import Location
from chartveil.sources.tables import store_once

# Exit statuses: all is well, a job refused to run, and a check found faults. A crash gives 1.
DONE, REFUSED, FAULTS_FOUND = 0, 2, 3

# More rows than any summary has.
MAX_SUMMARY_ROWS = 1000

LOCATION_ARGUMENTS = {
    "source": "the extract: a folder of Parquet tables, csv:FOLDER or catalog:NAMESPACE",
    "target": "the folder of the research tables",
    "vault": "the folder of the crosswalks and their key; keep it apart and private",
    "workspace": "the folder of the job's tables; give the same one to go on from an earlier run",
    "landing": "the folder into whose subfolder for each table new Parquet files are moved",
    "earlier": "the target of the earlier release",
    "later": "the target of the later release",
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chartveil").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except ChartveilError as error:
        print(f"chartveil: {error}", file=sys.stderr)
        return REFUSED


def release(arguments: Namespace) -> int:
    """Write the research tables. Run it again with the same folders to resume after a stop."""
    policy = Policy(site=arguments.site, strict_slips=arguments.strict_slips)
    job = Release(_open_extract(arguments), arguments.target, arguments.vault, policy)
    job.run(arguments.tables)
    if arguments.register:
        job.register(arguments.register)
    _show_summary(job.measure())
    return DONE


def check(arguments: Namespace) -> int:
    """List the data model's rules that a release breaks. Fails unless the source is the cause."""
    findings = check_conformance(Location(build_session(), arguments.target))
    broken = _show_summary(findings.filter(F.col("status") != "passed"))
    return DONE if broken.filter(F.col("status") == "error").isEmpty() else FAULTS_FOUND


def audit(arguments: Namespace) -> int:
    """Trace a release's dates to the extract. Fails if any is wrong, or offsets can be guessed."""
    places = _open_extract(arguments), arguments.target, arguments.vault
    faults = [
        _show_summary(audit_release(*places)).filter("n_correct < n_values + n_missing")
    ]
    audited = Release(*places)
    if AUDITED_DATES.keys() & audited.finished():
        faults.append(
            _show_summary(compute_recovery_rates(estimate_offsets(audited))).filter(
                "leaks"
            )
        )
    return DONE if all(found.isEmpty() for found in faults) else FAULTS_FOUND


def withdraw(arguments: Namespace) -> int:
    """Take patients who withdrew their consent out of stored tables, and of all later ones."""
    extract = _open_extract(arguments)
    vault, *folders = (
        Location(extract.spark, at) for at in (arguments.vault, *arguments.folders)
    )
    if not (Vault.exists(vault) and all(folder.exists() for folder in folders)):
        raise ConfigurationError("The vault or one of the folders does not exist.")
    patients = withdrawn_patients(
        extract.stored("consent_withdrawal"), arguments.effective_before
    )
    withdraw_patients(patients, extract, Vault(vault), folders)
    return DONE


def compare(arguments: Namespace) -> int:
    """Count the rows and patients that a release has lost and gained since an earlier one."""
    spark = build_session()
    _show_summary(
        compare_releases(
            Location(spark, arguments.earlier), Location(spark, arguments.later)
        )
    )
    return DONE


def merge(arguments: Namespace) -> int:
    """Merge an extract into a table that is kept current. A batch is applied only once."""
    extract = _open_extract(arguments)
    kind = INCREMENTAL_TABLES[arguments.table]
    extract.check(kind.reads)
    table = kind(Location(extract.spark, arguments.workspace), **_site(kind, arguments))
    table.merge(arguments.batch, extract)
    return DONE


def stream(arguments: Namespace) -> int:
    """Process the files that have landed, and with --every go on waiting for more."""
    extract = _open_extract(arguments)
    kind = STREAMS[arguments.stream]
    job = kind(
        extract, arguments.landing, arguments.workspace, **_site(kind, arguments)
    )
    job.start(arguments.every, arguments.state_partitions).awaitTermination()
    return DONE


def run(arguments: Namespace) -> int:
    """Run one of the jobs, and store or show its result."""
    job = JOBS[arguments.job]
    extract = _open_extract(arguments)
    output = Location(extract.spark, arguments.output) if arguments.output else None
    if output and output.exists():
        raise ConfigurationError(f"{output} exists already.")
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    result = job(extract.spark, extract, **options)
    if output:
        store_once(output, result)
    else:
        result.show(arguments.show, truncate=False)
    return DONE


def jobs(arguments: Namespace) -> int:
    """List the jobs that the run command takes."""
    for title, group in JOB_GROUPS.items():
        print(
            title,
            *(f"  {job.__name__:31}{_get_docstring_summary(job)}" for job in group),
            "",
            sep="\n",
        )
    return DONE


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chartveil", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable[[Namespace], int], *places: str) -> ArgumentParser:
        added = commands.add_parser(
            function.__name__,
            help=_get_docstring_summary(function),
            description=_get_docstring_summary(function),
        )
        added.set_defaults(command=function)
        _add_location_arguments(added, *places)
        return added

    releasing = command(release, "source", "target", "vault")
    releasing.add_argument(
        "--tables", nargs="+", choices=RESEARCH_TABLES, default=RESEARCH_TABLES
    )
    releasing.add_argument(
        "--strict-slips",
        action="store_true",
        help="leave out slips that span several encounters",
    )
    releasing.add_argument(
        "--register", metavar="NAMESPACE", help="name the tables in the catalog"
    )
    command(check, "target")
    command(audit, "source", "target", "vault")
    command(compare, "earlier", "later")

    withdrawing = command(withdraw, "source", "vault")
    withdrawing.add_argument(
        "folders", nargs="*", help="the targets and workspaces to clear"
    )
    withdrawing.add_argument("--effective-before", required=True, metavar="DAY")

    merging = command(merge, "source", "workspace")
    merging.add_argument("table", choices=INCREMENTAL_TABLES)
    merging.add_argument(
        "--batch", type=int, required=True, help="rises from merge to merge"
    )

    streaming = command(stream, "source", "landing", "workspace")
    streaming.add_argument("stream", choices=STREAMS)
    streaming.add_argument(
        "--every", help='how often to look for new files, as in "10 minutes"'
    )
    streaming.add_argument(
        "--state-partitions",
        type=int,
        default=0,
        help="fixed for good at the first start",
    )

    for writing in (releasing, merging, streaming):
        writing.add_argument(
            "--site", default=DEFAULT_SITE, help="the encounters' facility id"
        )

    by_job = command(run).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_arguments(
            by_job.add_parser(name, description=inspect.getdoc(job)), job
        )
    command(jobs)
    return parser


def _add_location_arguments(parser: ArgumentParser, *places: str) -> None:
    for name in places:
        parser.add_argument(f"--{name}", required=True, help=LOCATION_ARGUMENTS[name])
    if "source" in places:
        parser.add_argument(
            "--mappings", help="the mapping tables, if they lie elsewhere"
        )


def _add_job_arguments(parser: ArgumentParser, job: Job) -> None:
    _add_location_arguments(parser, "source")
    result = parser.add_mutually_exclusive_group(required=True)
    result.add_argument("--output", help="a new folder for the result, as Parquet")
    result.add_argument(
        "--show", type=int, metavar="N", help="print N rows, patient ids included"
    )
    for option in _get_job_options(job):
        required = option.default is option.empty
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=str if option.name in LOCATION_ARGUMENTS else type(option.default),
            required=required,
            default=None if required else option.default,
            help=LOCATION_ARGUMENTS.get(option.name, "default: %(default)s"),
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    _spark, _source, *options = inspect.signature(job).parameters.values()
    return options


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _open_extract(arguments: Namespace) -> Extract:
    return Extract(build_session(), arguments.source, arguments.mappings)


def _site(kind: type, arguments: Namespace) -> dict[str, str]:
    """Return the site as an option for those tables and streams that write encounters."""
    return (
        {"site": arguments.site} if "site" in inspect.signature(kind).parameters else {}
    )


def _show_summary(summary: DataFrame) -> DataFrame:
    """Print a summary, whose size the data model bounds, and return it as computed."""
    computed = summary.orderBy(*summary.columns).cache()
    computed.show(MAX_SUMMARY_ROWS, truncate=False)
    return computed
