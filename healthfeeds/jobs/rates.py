"""Jobs that land a network's price file and publish its rates as documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from healthfeeds.filesystem import FileInfo
from healthfeeds.functions.arrays import length
from healthfeeds.functions.documents import to_json_document
from healthfeeds.operators.sheets import get_allowed_billing_codes
from healthfeeds.plans import rates
from healthfeeds.plans.rates import RATE_KEY, ModifierPolicy, PlanStamp, PriceFiles
from healthfeeds.schemas import ITEMS_ARRAY, REFERENCES_ARRAY
from healthfeeds.scratch import materialize
from healthfeeds.sinks.delivery import require_answers
from healthfeeds.sinks.files import write_once
from healthfeeds.sinks.search import SearchTransport, bulk_load
from healthfeeds.sources.listing import last_named_file
from healthfeeds.sources.price_files import FurtherFields, read_price_arrays
from healthfeeds.workspace import Run, Workspace, load_name

PRICE_FILE_SUFFIXES = (".json", ".json.gz")


def land_price_files(
    workspace: Workspace,
    files_by_network: Mapping[str, Sequence[FileInfo]],
    further: FurtherFields = FurtherFields(),
) -> PriceFiles:
    """Land the files' item and provider reference arrays as nested tables, and return both."""
    load_id = load_name("prices", sorted(files_by_network.items()), further)
    arrays = read_price_arrays(workspace.spark, files_by_network, further)

    def land_array(array_name: str, table: str, key: str) -> DataFrame:
        return workspace.land(
            table, arrays[array_name].withColumnRenamed("number", key), load_id, key
        )

    items = land_array(ITEMS_ARRAY, "rate_items", "item_id")
    return PriceFiles(items, land_array(REFERENCES_ARRAY, "provider_refs", "ref_id"))


def publish_rates(
    workspace: Workspace,
    network: str,
    folder: str,
    sheets: DataFrame,
    plan: PlanStamp,
    run: Run,
    *,
    policy: ModifierPolicy = ModifierPolicy.FILL_MISSING,
    further: FurtherFields = FurtherFields(),
    suffixes: Sequence[str] = PRICE_FILE_SUFFIXES,
    search: SearchTransport | None = None,
) -> DataFrame:
    """Publish and return the rate documents of the network's price file whose name sorts last.

    The version is the run date; an already published version is rejected. Malformed elements and
    rejected rates are quarantined and never published. The documents include the extra fields in
    ``further``. They are also written as JSON Lines and indexed if ``search`` is set; nothing is
    published until the search service has responded for every document.
    """
    publication = workspace.publication("rates", network)
    version = run.date.isoformat()
    publication.require_new(version)
    file = last_named_file(workspace.spark, folder, suffixes)
    load_id = load_name(f"{network}-{version}", file, plan, policy, further)

    landed = land_price_files(workspace, {network: [file]}, further)
    for name, df in (
        (ITEMS_ARRAY, landed.items),
        (REFERENCES_ARRAY, landed.references),
    ):
        malformed = df.filter(isnotnull("malformed"))
        workspace.quarantine(
            name, load_id, malformed.select("file_name", "position", "malformed")
        )
    allowlisted = landed.listed(get_allowed_billing_codes(sheets))
    workspace.quarantine("rates", load_id, _get_rejected_rates(allowlisted))

    documents = rates.with_plan_metadata(
        rates.build_rate_documents(allowlisted, {network: policy}), plan
    )
    documents = materialize(documents, "rates")
    write_once(
        documents, workspace.path("output", "rates", network, load=load_id), "json"
    )
    if search:
        outcomes_folder = workspace.path("deliveries", "rates", load=load_id)
        require_answers(index_rates(documents, search, outcomes_folder))
    publication.publish(documents, version)
    return publication.read_version(version)


def index_rates(
    documents: DataFrame, search: SearchTransport, outcomes_folder: str
) -> DataFrame:
    """Bulk load rate documents into their network's index, and return each document's outcome."""
    index_rows = documents.select(
        *RATE_KEY,
        concat(lit("rates_"), "network").alias("index_name"),
        (length("provider_groups") + length("negotiated_prices")).alias(
            "nested_objects"
        ),
        to_json_document(struct("*")).alias("document"),
    )
    return bulk_load(index_rows, concat_ws("-", *RATE_KEY), search, outcomes_folder)


def _get_rejected_rates(files: PriceFiles) -> DataFrame:
    """Return rejected rates as JSON, using the raw text for those nulled by an unparsable price."""
    unreadable = files.items.select("item_id", inline("unreadable_rates"))
    rejection_columns = {
        "rate": coalesce("rate_text", to_json_document("rate")),
        "reason": when(isnotnull("rate_text"), "unreadable_price").otherwise(
            col("reason")
        ),
    }
    rejected = rates.get_rejected_rates(files).join(unreadable, list(RATE_KEY), "left")
    return rejected.withColumns(rejection_columns).drop("rate_text")
