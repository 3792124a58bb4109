"""Jobs that sync the provider directory with a network's latest roster."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from healthfeeds.functions.dates import start_of_day
from healthfeeds.functions.references import resource_reference
from healthfeeds.functions.text import null_string, switch
from healthfeeds.jobs.delivery import deliver_resources
from healthfeeds.jobs.exchange import import_bundles
from healthfeeds.jobs.landed import Landed
from healthfeeds.operators.joins import union_by_name
from healthfeeds.operators.mapping import parse_mapping_rules
from healthfeeds.plans import directory as plans
from healthfeeds.plans import directory_audits
from healthfeeds.plans.directory import (
    MERGE_FUNCTIONS,
    ROSTER_MAPPING,
    MERGE_STEPS,
    Directory,
)
from healthfeeds.plans.layouts import Layout, with_serialized_document
from healthfeeds.plans.resources import apply_resource_changes
from healthfeeds.plans.stored import filter_by_type
from healthfeeds.scratch import materialize
from healthfeeds.sinks.remote_store import StoreTransport
from healthfeeds.sinks.store import searchable
from healthfeeds.sources.bundles import ExportFormat
from healthfeeds.sources.listing import last_named_file
from healthfeeds.sources.rosters import read_rosters
from healthfeeds.tasks import write_concurrently
from healthfeeds.workspace import Run, Workspace, file_load


def sync_directory(
    workspace: Workspace,
    rosters_dir: str,
    config: Directory,
    run: Run,
    *,
    steps: Collection[str] = MERGE_STEPS,
    sheets: DataFrame | None = None,
    export: str | None = None,
    form: ExportFormat = ExportFormat(),
    remote: StoreTransport | None = None,
) -> DataFrame:
    """Merge the roster zip whose name sorts last in a folder into the store; see `merge_roster`.

    If ``export`` is set, the server export in that folder is imported first. If ``remote`` is
    set, the store's changes are then delivered as full documents. The job fails if any of them
    get no response; rerun it to resend them.
    """
    if export:
        import_bundles(workspace, export, form)
    file = last_named_file(workspace.spark, rosters_dir, [".zip"])
    load_id = run.load_name(file, config, sorted(steps))
    records = read_rosters(workspace.spark, [file])
    workspace.quarantine_records("roster_rows", file_load(file), records.overlong)
    roster_rows = records.rows.withColumnRenamed("batch_index", "row_id")
    workspace.land("roster_rows", roster_rows, file_load(file), "row_id")
    id_offset = workspace.store.reserve_ids(
        load_id, roster_rows.count() + records.overlong.count()
    )

    landed = Landed(roster_rows, run.id, load_id, shift=id_offset, id_shift=id_offset)
    counts = merge_roster(workspace, landed, config, run, steps, sheets, form.layout)
    if remote:
        deliver_resources(workspace, remote)
    return counts


def merge_roster(
    workspace: Workspace,
    roster: Landed,
    config: Directory,
    run: Run,
    steps: Collection[str] = MERGE_STEPS,
    sheets: DataFrame | None = None,
    layout: Layout = Layout.FHIR,
) -> DataFrame:
    """Merge one roster's rows into the store and return resource counts by action.

    ``steps`` selects among the three resource types and the phone merge. All changes are committed
    atomically, so an interruption cannot leave a partial merge. Updated documents preserve fields
    that the merge does not recognize, and inserted documents are serialized in ``layout``.
    A ``roster_mapping`` sheet in ``sheets`` overrides rules in `ROSTER_MAPPING`.
    """
    overrides = {} if sheets is None else parse_mapping_rules(sheets).get("roster", {})
    offices = plans.map_roster_offices(roster.rows, {**ROSTER_MAPPING, **overrides})
    load_id = roster.load
    existing = workspace.store.read(before=load_id).filter(
        col("tenant") == config.tenant
    )
    searchable_resources = searchable(existing)

    merged = plans.merge_all(offices, searchable_resources, config, steps)
    changes = materialize(plans.changed(merged), "changes")
    is_insert = col("action") == "insert"
    if (committed := workspace.store.made_by(load_id)) is None:
        inserts = with_serialized_document(
            _assign_store_ids(changes.filter(is_insert), roster, run), layout
        )
        updates = apply_resource_changes(existing, changes.filter(~is_insert), run.date)
        committed = workspace.store.commit(union_by_name([updates, inserts]), load_id)

    # Report the fields that downstream systems need to register each inserted Location.
    new_locations = filter_by_type(committed, "Location").filter(is_insert)
    reports = {
        "new_locations": new_locations.select(
            resource_reference().alias("location"), "address.line"
        ),
        "roster_counts": directory_audits.compute_dedupe_counts(offices),
        "tagged_duplicates": directory_audits.tagged_duplicates(
            searchable_resources, config
        ),
    }
    writes = [
        partial(workspace.report, name, load_id, df) for name, df in reports.items()
    ]
    for resource_type in (step for step in steps if step in MERGE_FUNCTIONS):
        rejected_offices = plans.get_rejected_offices(offices, resource_type).select(
            "row_id", "reason"
        )
        rejected_rows = roster.rows.join(rejected_offices, "row_id").drop("row_id")
        writes.append(
            partial(
                workspace.quarantine,
                f"roster_{resource_type.lower()}",
                load_id,
                rejected_rows,
            )
        )
    write_concurrently(workspace.spark, *writes)
    counts = changes.groupBy("resource_type", "action").agg(
        count("*").alias("resources"), F.sum("phones_added").alias("phones_added")
    )
    return workspace.report("directory_changes", load_id, counts)


def _assign_store_ids(inserts: DataFrame, roster: Landed, run: Run) -> DataFrame:
    """Replace the temporary roster row ids of inserted resources with store ids."""
    ids_by_type = {
        resource_type: roster.ids(resource_type, "resource_id")
        for resource_type in MERGE_FUNCTIONS
    }
    return inserts.withColumns(
        {
            "origin_id": col("resource_id"),
            "resource_id": roster.number("resource_id"),
            "id": switch("resource_type", ids_by_type, null_string()),
            "last_updated": start_of_day(run.date),
        }
    )
