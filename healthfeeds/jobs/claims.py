"""Jobs that publish allowed amounts from claim extracts and maintain the expected-amount model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sha2, struct, when

from healthfeeds.errors import MalformedFileError
from healthfeeds.functions.arrays import total
from healthfeeds.functions.dates import date_from_file_name
from healthfeeds.functions.documents import to_json_document
from healthfeeds.operators.sheets import (
    get_layout_columns,
    get_allowed_billing_codes,
    get_network_codes,
)
from healthfeeds.plans import amount_model, claims, ledger
from healthfeeds.plans.claims import EligibilityCriteria
from healthfeeds.scratch import local_table, materialize, materialize_summary
from healthfeeds.sinks.delivery import require_answers
from healthfeeds.sinks.files import write_once
from healthfeeds.sinks.search import SearchTransport, bulk_load
from healthfeeds.sinks.tables import Table
from healthfeeds.sinks.versions import Publication
from healthfeeds.sources.delimited import read_claim_extracts
from healthfeeds.sources.listing import last_named_file
from healthfeeds.sources.tables import read_tables
from healthfeeds.workspace import Run, Workspace, file_load, files_of

DATASET = "allowed_amounts"
DEFAULT_ALIASES = ("all",)


def publish_allowed_amounts(
    workspace: Workspace,
    extracts_dir: str,
    sheets: DataFrame,
    *,
    aliases: Sequence[str] = DEFAULT_ALIASES,
    eligibility: EligibilityCriteria = EligibilityCriteria(),
    search: SearchTransport | None = None,
) -> DataFrame:
    """Publish and return the price rows of the extract whose file name sorts last in a folder.

    The version is the date in the file name; an already published version is rejected before any
    write. Malformed lines are quarantined. The rows are also written as CSV and indexed if
    ``search`` is set. Publishing runs last, so a published version implies that all other steps
    succeeded. Raises `DeliveryError` if any row has no response from the search service.
    """
    spark = workspace.spark
    publication = workspace.publication(DATASET)
    file = last_named_file(spark, extracts_dir)
    file_date = spark.range(1).select(date_from_file_name(lit(file.name))).first()[0]
    if file_date is None:
        raise MalformedFileError(f"{file.path} has no date in its name")
    version = file_date.isoformat()
    load_id = file_load(file)
    publication.require_new(version)

    records = read_claim_extracts(spark, [file], get_layout_columns(sheets, "claims"))
    lines = workspace.land("claim_lines", records.rows, load_id)
    workspace.quarantine_records("claim_lines", load_id, records.overlong)
    workspace.quarantine("claim_lines", load_id, claims.find_malformed_lines(lines))
    prices = claims.price_rows(
        lines, get_allowed_billing_codes(sheets), eligibility
    ).drop("file_date")
    prices = materialize(prices, "prices")
    write_once(prices, workspace.path("output", DATASET, load=load_id), "csv")
    if search:
        documents = prices.select(
            lit(f"{DATASET}_{version}").alias("index_name"),
            to_json_document(struct("*")).alias("document"),
        ).withColumn("id", sha2("document", 256))
        outcomes_folder = workspace.path("deliveries", DATASET, load=load_id)
        require_answers(bulk_load(documents, col("id"), search, outcomes_folder))
    workspace.keep_copy("archive", "claim_extracts", load_id, file)
    publication.publish(prices, version, aliases)
    return publication.read_version(version)


def publish_history(
    lines: DataFrame,
    billing_codes: DataFrame,
    publication: Publication,
    aliases: Sequence[str] = DEFAULT_ALIASES,
) -> DataFrame:
    """Backfill landed extracts in one pass, as if they were published in file name order.

    Returns each file's ``version``, ``outcome``, published row count (``price_rows``) and the
    first alias's cumulative row count as of that file (``alias_rows``). Counts are read back from
    the publication. At most one file is published per calendar day, so collecting them is cheap.
    """
    spark = lines.sparkSession
    version = col("version").cast("string")
    outcome = when(version.isin(publication.versions()), "refused").otherwise(
        col("outcome")
    )
    files = materialize_summary(
        claims.assign_extract_versions(lines).withColumn("outcome", outcome)
    )
    files_to_publish = files.filter(col("outcome") == "published")
    file_by_version = dict(files_to_publish.select(version, "file_name").collect())

    selected_lines = lines.filter(col("file_name").isin(list(file_by_version.values())))
    prices = claims.price_rows(selected_lines, billing_codes).withColumnRenamed(
        "file_date", "version"
    )
    publication.publish_each(prices, sorted(file_by_version), aliases)

    row_counts = []
    if publication.versions(aliases[0]):
        version_counts = (
            publication.read_alias(aliases[0]).groupBy(version).count().collect()
        )
        # Versions from earlier runs have no file here; their empty name sorts before all others.
        row_counts = [
            {"source": file_by_version.get(day, ""), "size": count}
            for day, count in version_counts
        ]
    alias_counts = local_table(spark, row_counts, "source string, size bigint")
    alias_counts = alias_counts.agg(collect_list(struct("source", "size"))).scalar()
    counts_for_file = F.filter(
        "held", lambda entry: entry["source"] == col("file_name")
    )
    counts_through_file = F.filter(
        "held", lambda entry: entry["source"] <= col("file_name")
    )
    return files.withColumn("held", alias_counts).select(
        *files.columns,
        total(counts_for_file["size"]).alias("price_rows"),
        total(counts_through_file["size"]).alias("alias_rows"),
    )


def rebuild_ledger(
    workspace: Workspace, run: Run, data_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the claim ledger from all landed extracts and enrollment files.

    Reads from ``data_dir`` if set, otherwise the workspace. Lines missing a key are quarantined.
    """
    source_dir = data_dir or workspace.root
    tables = read_tables(
        workspace.spark, source_dir, "claim_lines", "edi_lines", "control_sheets"
    )
    load_id, (lines, edi_lines, sheets) = (
        run.load_name("ledger", *map(files_of, tables)),
        tables,
    )
    workspace.quarantine("ledger_lines", load_id, ledger.find_lines_missing_keys(lines))
    members = ledger.get_enrolled_members(edi_lines, get_network_codes(sheets))
    checked_lines = ledger.check_line_eligibility(
        lines, ledger.get_enrollment_periods(edi_lines), members
    )
    workspace.claim_ledger.replace(checked_lines, load_id)
    return workspace.claim_ledger.read()


def score_latest_extract(lines: DataFrame, model: Table, load_id: str) -> DataFrame:
    """Train on the earlier extracts, store the model, and predict the latest extract's amounts.

    To score later extracts without retraining, call `amount_model.score` with ``model.read()``.
    """
    train_lines, latest_lines = amount_model.split_train_test(lines)
    if load_id not in model.loads():
        model.replace(amount_model.train(train_lines), load_id)
    return amount_model.score(latest_lines, model.read())
