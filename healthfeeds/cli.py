"""Command-line interface with one command per job, for any scheduler, and one to run queries."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from healthfeeds import scratch
from healthfeeds.errors import FeedError
from healthfeeds.jobs import (
    broker,
    claims,
    clinical,
    delivery,
    directory,
    exchange,
    intake,
    members,
    onboarding,
    rates,
)
from healthfeeds.jobs.inbox import collect_inbox
from healthfeeds.jobs.server_load import load_onto_export
from healthfeeds.plans.broker import Broker
from healthfeeds.plans.clinical.feed import Source
from healthfeeds.plans.directory import MERGE_STEPS, Directory
from healthfeeds.plans.layouts import Layout
from healthfeeds.plans.onboarding import Partner
from healthfeeds.plans.rates import ModifierPolicy, PlanStamp
from healthfeeds.plans.records import PAGE_SIZE
from healthfeeds.queries.catalog import QUERIES
from healthfeeds.session import build_session
from healthfeeds.sinks.files import write_files
from healthfeeds.sinks.http_transports import HttpResourceStore, HttpSearchIndex
from healthfeeds.sources.bundles import ExportFormat
from healthfeeds.sources.database import Database
from healthfeeds.sources.price_files import FurtherFields
from healthfeeds.sources.sheets import read_sheets
from healthfeeds.streaming.broker import watch_coverage_inbox
from healthfeeds.workspace import Run, Workspace


def _today() -> date:
    return datetime.now(UTC).date()


def _json_file_loader[T](factory: Callable[..., T]) -> Callable[[str], T]:
    """Return a loader that builds an object from a JSON file, to keep secrets out of CLI args."""
    return lambda path: factory(**json.loads(Path(path).read_text()))


ARGUMENTS = {
    "workspace": {"help": "the folder in which the jobs keep their tables"},
    "source": {"help": "the folder to read"},
    "target": {"help": "a new folder to write"},
    "sheets": {"help": "the folder of control sheets, one CSV file each"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see list-queries"},
    "table": {"choices": exchange.FLAT_TABLES},
    "sql": {"help": "the query whose result replaces the table"},
    "database": {
        "type": _json_file_loader(Database),
        "help": "a JSON file with url and properties",
    },
    "plan": {
        "type": _json_file_loader(PlanStamp),
        "help": "a JSON file with the plan's seven constants",
    },
    "remote": {
        "type": _json_file_loader(HttpResourceStore),
        "help": "a JSON file with url and headers",
    },
    "network": {"help": "the network whose prices these are"},
    "organization": {"help": "the name of the organization that the members belong to"},
    "partner": {"help": "the name under which the inbox is recorded"},
    "tag": {"help": "the identifier value that marks what this roster lists"},
    "feed": {"choices": intake.FEEDS},
    "columns": {"nargs": "+", "help": "the names of a record's cells, in order"},
    "--run-id": {"help": "repeat it to restart a run; by default the run date"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "a job takes today, in UTC, without it",
    },
    "--sheets": {
        "help": "a folder of mapping sheets, for files with other columns than ours"
    },
    "--output": {"help": "write the result to this new folder instead of showing it"},
    "--state": {
        "help": "where a query keeps what it writes; a stream resumes from there"
    },
    "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
    "--aliases": {"nargs": "+", "default": claims.DEFAULT_ALIASES},
    "--modifiers": {
        "choices": [policy.value for policy in ModifierPolicy],
        "default": "fill-missing",
    },
    "--fields": {
        "type": _json_file_loader(FurtherFields),
        "default": FurtherFields(),
        "help": "a JSON file with the types of further item, price and provider fields",
    },
    "--guard": {"help": "a SQL condition that a database row must meet to be changed"},
    "--columns": {"nargs": "+", "help": "by default all"},
    "--search": {
        "type": _json_file_loader(HttpSearchIndex),
        "help": "a JSON file with url and headers",
    },
    "--remote": {
        "type": _json_file_loader(HttpResourceStore),
        "help": "a JSON file with url and headers",
    },
    "--broker": {
        "type": _json_file_loader(Broker),
        "default": Broker(),
        "help": "a JSON file with the broker's tenant, source_tag, insurer and quote_site",
    },
    "--data-source": {
        "default": Source.tag,
        "help": "what the resources name as their source",
    },
    "--tenants": {"nargs": "+", "help": "by default all"},
    "--feeds": {"nargs": "+", "help": "by default all"},
    "--steps": {"nargs": "+", "choices": MERGE_STEPS, "default": MERGE_STEPS},
    "--validate": {
        "action": "store_true",
        "help": "set batches aside that fail their rules",
    },
    "--bundles": {
        "help": "read coverages and plans from the exported bundles in this folder"
    },
    "--every": {"help": "keep watching at this interval, such as '1 hour'"},
    "--export": {"help": "first import the server's export in this folder"},
    "--layout": {
        "type": Layout,
        "choices": list(Layout),
        "help": "how the export spells JSON",
    },
    "--tenant": {"help": "the tenant of exported resources that name none"},
    "--serial-ids": {"action": "store_true", "help": "the server's ids count up"},
    "--clinical-inbox": {"help": "the clinics' folder"},
    "--broker-inbox": {"help": "the broker's folder"},
    "--after": {
        "type": int,
        "default": 0,
        "help": "the last run that you already have",
    },
    "--page-size": {"type": int, "default": PAGE_SIZE},
    "--connections": {"type": int, "help": "the most tasks that send at once"},
    "--organization": {},
    "--affiliate": {},
    "--line-of-business": {},
}
RUN = ("--run-id", "--run-date")
FORM = ("--layout", "--tenant", "--serial-ids")


@dataclass(frozen=True)
class Call:
    """A command's Spark session and parsed arguments, plus common objects derived from them."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def workspace(self) -> Workspace:
        return Workspace(self.spark, self.args.workspace)

    @property
    def run(self) -> Run:
        run_date = self.args.run_date or _today()
        return Run(self.args.run_id or run_date.isoformat(), run_date)

    @property
    def sheets(self) -> DataFrame | None:
        return read_sheets(self.spark, self.args.sheets) if self.args.sheets else None

    @property
    def form(self) -> ExportFormat:
        return ExportFormat(**self.options("layout", "tenant", "serial_ids"))

    def options(self, *names: str) -> dict[str, object]:
        """Return the named arguments that are not None, as keyword arguments for a job."""
        return {
            name: value
            for name in names
            if (value := getattr(self.args, name)) is not None
        }


Command = Callable[[Call], DataFrame | None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, accepting the given `ARGUMENTS`."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


@command()
def list_queries(_: Call) -> None:
    """List the available queries with a summary of each."""
    for name, query_fn in QUERIES.items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command("name", "source", "--output", "--format", "--run-date", "--state")
def query(call: Call) -> None:
    """Run a query against a workspace or a directory of landing tables."""
    query_fn = QUERIES[call.args.name]
    args = call.args
    cli_options = {"run_date": args.run_date, "folder": args.state}
    options = {
        name: cli_options[name]
        for name in signature(query_fn).parameters
        if cli_options.get(name)
    }
    result = query_fn(call.spark, args.source, **options)
    if args.output:
        write_files(result, args.output, args.format)
    else:
        result.show()


@command("workspace", "feed", "source", "columns", *RUN)
def land_files(call: Call) -> None:
    """Ingest all new claim extracts or accumulator files in a directory and print their totals."""
    args = call.args
    _print_counts(
        intake.land_partner_files(
            call.workspace, args.feed, args.source, args.columns, call.run
        )
    )


@command("workspace", *RUN)
def rebuild_ledger(call: Call) -> DataFrame:
    """Rebuild the claim ledger from all ingested extracts and enrollment files."""
    return claims.rebuild_ledger(call.workspace, call.run)


@command("workspace", "source", "sheets", "--aliases", "--search")
def publish_allowed_amounts(call: Call) -> DataFrame:
    """Publish allowed amounts from the latest claims extract."""
    options = call.options("aliases", "search")
    return claims.publish_allowed_amounts(
        call.workspace, call.args.source, call.sheets, **options
    )


@command(
    "workspace",
    "network",
    "source",
    "sheets",
    "plan",
    "--modifiers",
    "--fields",
    "--search",
    *RUN,
)
def publish_rates(call: Call) -> DataFrame:
    """Publish rate documents from a network's latest price file."""
    args = call.args
    options = {"policy": ModifierPolicy(args.modifiers), "further": args.fields}
    options |= call.options("search")
    return rates.publish_rates(
        call.workspace,
        args.network,
        args.source,
        call.sheets,
        args.plan,
        call.run,
        **options,
    )


@command("workspace", "source", "sheets", "organization", *RUN)
def rebuild_members(call: Call) -> DataFrame:
    """Rebuild the member table from the latest enrollment file."""
    source = call.args.source
    organization = call.args.organization
    return members.rebuild_members(
        call.workspace, source, call.sheets, organization, call.run
    )


@command("workspace", "source", *RUN)
def update_deductibles(call: Call) -> DataFrame:
    """Update members' remaining deductibles from the latest accumulator file."""
    return members.update_deductibles(call.workspace, call.args.source, call.run)


@command("workspace", *RUN)
def register_members(call: Call) -> DataFrame:
    """Add all stored patients to the member registry."""
    return members.register_members(call.workspace, call.run)


@command("workspace", *RUN)
def rebuild_master_index(call: Call) -> DataFrame:
    """Rebuild the master patient index: one golden record per person, and the patient crosswalk."""
    return members.rebuild_master_index(call.workspace, call.run)


@command("workspace", "partner", "source", "--feeds", *RUN)
def collect(call: Call) -> DataFrame:
    """Load an inbox's new CSV files into one staging dataset per feed."""
    args = call.args
    return collect_inbox(
        call.workspace, args.partner, args.source, call.run, args.feeds
    )


@command("workspace", "source", "sheets", "--feeds", "--validate", "--broker", *RUN)
def load_broker(call: Call) -> None:
    """Load the broker's new plan and coverage files."""
    options = call.options("feeds", "validate", "broker")
    counts = broker.load_broker_files(
        call.workspace, call.args.source, call.sheets, call.run, **options
    )
    _print_counts(counts.groupBy("feed", "outcome", "reason").sum("row_count"))


@command("workspace", "--bundles", "--broker", *RUN)
def settle_enrollments(call: Call) -> DataFrame:
    """Reconcile pending enrollments against the coverages for the run date."""
    return broker.settle_enrollments(
        call.workspace, call.run, **call.options("bundles", "broker")
    )


@command("workspace", "source", "sheets", "--broker", *RUN)
def broker_day(call: Call) -> DataFrame:
    """Validate and load the broker's new files, then reconcile enrollments."""
    args = call.args
    return broker.run_broker_day(
        call.workspace, args.source, call.sheets, call.run, args.broker
    )


@command("workspace", "sheets", "--broker", *RUN)
def relink_coverages(call: Call) -> DataFrame:
    """Repair coverages whose patient reference is missing or points to the placeholder patient."""
    broker_rows = call.workspace.table("broker_rows").read()
    return broker.relink_coverages(
        call.workspace, broker_rows, call.sheets, call.run, call.args.broker
    )


@command("workspace", "source", "sheets", "--every", "--broker")
def watch_coverages(call: Call) -> None:
    """Load the broker's coverage files as a stream."""
    options = call.options("every", "broker")
    watch_coverage_inbox(
        call.workspace, call.args.source, call.sheets, _today, **options
    )


@command(
    "workspace",
    "source",
    "tag",
    "--steps",
    "--sheets",
    "--export",
    "--remote",
    *FORM,
    *RUN,
)
def sync_directory(call: Call) -> None:
    """Merge the latest provider roster into the provider directory."""
    args = call.args
    options = call.options("steps", "export", "remote") | {
        "sheets": call.sheets,
        "form": call.form,
    }
    counts = directory.sync_directory(
        call.workspace, args.source, Directory(args.tag), call.run, **options
    )
    _print_counts(counts)


@command(
    "workspace", "source", "--tenants", "--feeds", "--sheets", "--data-source", *RUN
)
def load_clinical(call: Call) -> None:
    """Load new clinical feed files."""
    options = call.options("tenants", "feeds")
    options |= {"sheets": call.sheets, "source": Source(call.args.data_source)}
    counts = clinical.load_clinical_feeds(
        call.workspace, call.args.source, call.run, **options
    )
    _print_counts(counts.groupBy("feed").sum("processed", "unprocessed"))


@command("workspace", "--organization", "--affiliate", "--line-of-business", *RUN)
def onboard(call: Call) -> DataFrame:
    """Write load batch manifests for one partner, or for all partners by default."""
    partner = Partner(
        call.args.organization, call.args.affiliate, call.args.line_of_business
    )
    return onboarding.onboard_partners(call.workspace, call.run, partner)


@command("workspace", *RUN)
def refresh_batches(call: Call) -> DataFrame:
    """Update each load batch's status based on whether all of its feeds have run."""
    return onboarding.refresh_batch_status(call.workspace, call.run)


@command("workspace", "source", *RUN)
def import_tables(call: Call) -> None:
    """Initialize a workspace from the resource, enrollment and load control landing tables."""
    exchange.import_tables(call.workspace, call.args.source, call.run)


@command("workspace", "sheets")
def import_sheets(call: Call) -> None:
    """Copy the control sheets into the workspace so that queries can read them."""
    exchange.import_sheets(call.workspace, call.args.sheets)


@command("workspace", "source", *FORM)
def import_bundles(call: Call) -> DataFrame:
    """Sync the resource store from a FHIR server's exported bundles or resources."""
    return exchange.import_bundles(call.workspace, call.args.source, call.form)


@command(
    "workspace",
    "source",
    "sheets",
    "--clinical-inbox",
    "--broker-inbox",
    "--broker",
    *FORM,
    *RUN,
)
def import_and_load(call: Call) -> DataFrame:
    """Import a FHIR server export, then load the inboxes, resolving references against it."""
    options = call.options("clinical_inbox", "broker_inbox", "broker") | {
        "form": call.form
    }
    return load_onto_export(
        call.workspace, call.args.source, call.sheets, call.run, **options
    )


@command("workspace", "table", "database", "sql", *RUN)
def pull_table(call: Call) -> None:
    """Overwrite a workspace table with the result of a database query."""
    args = call.args
    exchange.pull_table(call.workspace, args.table, args.database, args.sql, call.run)


@command("workspace", "table", "database")
def push_table(call: Call) -> None:
    """Fully refresh a database table from the workspace table of the same name."""
    exchange.push_table(call.workspace, call.args.table, call.args.database)


@command("workspace", "table", "database", "--guard", "--columns")
def push_updates(call: Call) -> None:
    """Update database rows by key, writing only those that jobs changed since the last pull."""
    args = call.args
    options = call.options("guard", "columns")
    print(
        f"{exchange.push_updates(call.workspace, args.table, args.database, **options)} rows"
    )


@command("workspace", "table", "database")
def push_new_rows(call: Call) -> None:
    """Insert rows whose keys are not yet in the database table."""
    print(
        f"{exchange.push_new_rows(call.workspace, call.args.table, call.args.database)} rows"
    )


@command("workspace", "target")
def export_index(call: Call) -> None:
    """Export the store's searchable resources as JSON Lines, partitioned by tenant and type."""
    exchange.export_index(call.workspace, call.args.target)


@command("workspace", "target")
def export_resources(call: Call) -> None:
    """Export all stored resources as JSON Lines, partitioned by tenant and type."""
    exchange.export_resources(call.workspace, call.args.target)


@command("workspace", "target", "--after")
def export_changes(call: Call) -> DataFrame:
    """Export all creates, updates and deletes after a run as JSON Lines, partitioned by run."""
    return exchange.export_changes(call.workspace, call.args.target, call.args.after)


@command("workspace", "target", "--page-size")
def export_records(call: Call) -> DataFrame:
    """Export each patient's full record as paginated FHIR bundles, partitioned by tenant."""
    return exchange.export_patient_records(
        call.workspace, call.args.target, call.args.page_size
    )


@command("workspace", "remote", "--connections")
def deliver_resources(call: Call) -> None:
    """Send the store's undelivered changes to a FHIR server in dependency order."""
    options = call.options("connections")
    outcomes = delivery.deliver_resources(call.workspace, call.args.remote, **options)
    _print_counts(outcomes.groupBy("resource_type", "method", "outcome").count())


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Jobs never print rows, which may contain PII."""
    args = _parser().parse_args(argv)
    spark = build_session()
    try:
        with scratch.scope(spark):
            result = args.command(Call(spark, args))
            if result is not None:
                print(f"{result.count()} rows")
    except FeedError as error:
        print(f"healthfeeds: {error}", file=sys.stderr)
        return 1
    return 0


def _print_counts(counts: DataFrame) -> None:
    """Print summary counts for a load. The full report is stored in the workspace."""
    counts.orderBy(*counts.columns).show(100, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="healthfeeds", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser
