"""Job that loads partner inboxes on top of a FHIR server's existing resources."""

from contextlib import suppress

from pyspark.sql import DataFrame

from healthfeeds.errors import EmptyInputError
from healthfeeds.jobs.broker import load_broker_files
from healthfeeds.jobs.clinical import load_clinical_feeds
from healthfeeds.jobs.exchange import import_bundles
from healthfeeds.plans.broker import Broker
from healthfeeds.plans.resources import get_row_links
from healthfeeds.sources.bundles import ExportFormat
from healthfeeds.workspace import Run, Workspace


def load_onto_export(
    workspace: Workspace,
    export: str,
    sheets: DataFrame,
    run: Run,
    *,
    clinical_inbox: str | None = None,
    broker_inbox: str | None = None,
    form: ExportFormat = ExportFormat(),
    broker: Broker = Broker(),
) -> DataFrame:
    """Import the server's export, then load any new files in the inboxes.

    This lets new resources reference existing Patients, Practitioners and Organizations by their
    server ids. Returns each loaded row's links; see `healthfeeds.plans.resources.get_row_links`.
    """
    import_bundles(workspace, export, form)
    if clinical_inbox:
        with suppress(EmptyInputError):
            load_clinical_feeds(workspace, clinical_inbox, run, sheets=sheets)
    if broker_inbox:
        with suppress(EmptyInputError):
            load_broker_files(workspace, broker_inbox, sheets, run, broker=broker)
    return get_row_links(workspace.store.read())
