"""Jobs that write manifests for partner load batches and track batch status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from healthfeeds.plans import onboarding
from healthfeeds.plans.onboarding import BATCH_KEY, COMPLETED, PENDING, Partner
from healthfeeds.sinks.files import write_once
from healthfeeds.workspace import Run, Workspace


def onboard_partners(
    workspace: Workspace, run: Run, partner: Partner = Partner()
) -> DataFrame:
    """Write one JSON manifest per batch for one or all partners, and return the manifests.

    A batch is 'pending' while its manifest is written and 'completed' afterwards, so an
    interrupted run shows which batches are unfinished, and a rerun completes them.
    """
    load_id = run.load_name("onboarding", partner, workspace.load_control.base_load())
    manifest_rows = onboarding.manifests(workspace.load_control.read(), partner)
    manifests = workspace.report("manifests", load_id, manifest_rows)
    batch_keys = manifests.select(*BATCH_KEY)

    _set_status(
        workspace, batch_keys.withColumn("status", lit(PENDING)), f"{load_id}-{PENDING}"
    )
    documents = onboarding.settings_by_resource(manifests).withColumn(
        "batch", col("batch_id")
    )
    write_once(
        documents,
        workspace.path("output", "manifests", load=load_id),
        "json",
        ["batch"],
    )
    _set_status(
        workspace,
        batch_keys.withColumn("status", lit(COMPLETED)),
        f"{load_id}-{COMPLETED}",
    )
    return manifests


def refresh_batch_status(workspace: Workspace, run: Run) -> DataFrame:
    """Update and return each batch's status based on whether all of its feeds have run."""
    progress = onboarding.progress(workspace.load_control.read())
    load_id = run.load_name("batch-status", workspace.load_control.base_load())
    _set_status(workspace, progress, load_id)
    return onboarding.batches(workspace.load_control.read()).select(
        *BATCH_KEY, "status"
    )


def _set_status(workspace: Workspace, statuses: DataFrame, load_id: str) -> None:
    load_control = workspace.load_control.read(before=load_id)
    changed = onboarding.set_status(onboarding.batches(load_control), statuses).filter(
        "changed"
    )
    updates = load_control.drop("status").join(
        changed.select("record_id", "status"), "record_id"
    )
    workspace.load_control.upsert(updates, load_id)
