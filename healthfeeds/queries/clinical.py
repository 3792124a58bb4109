"""Queries over the eighteen clinical feeds.

Each single-feed ``*_load`` query returns one row per accepted input row, containing the fields of
the resource and its child resources. Rows whose patient or practitioner is missing from their
tenant's store are excluded. `healthfeeds.jobs.clinical.load_clinical_feeds` loads the selected
tenants and feeds from their inboxes into the store and records the outcome of every row.
"""

from pyspark.sql import DataFrame, SparkSession

from healthfeeds.plans.clinical import FEEDS, load, patients
from healthfeeds.sources.tables import read_tables, ensure_parallelism


def patient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Patients, excluding rows with a missing patient ID or a malformed birth date."""
    return _records(spark, data_dir, "patient")


def practitioner_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Practitioners from rows with a parseable NPI."""
    return _records(spark, data_dir, "practitioner")


def practitioner_role_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build PractitionerRoles, each linked to its practitioner by NPI."""
    return _records(spark, data_dir, "practitioner_role")


def allergy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build AllergyIntolerances, each with its reaction."""
    return _records(spark, data_dir, "allergy")


def condition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Conditions, each linked to its patient."""
    return _records(spark, data_dir, "condition")


def procedure_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Procedures, each with a child Location."""
    return _records(spark, data_dir, "procedure")


def immunization_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Immunizations, each with a parsed dose and a child Location."""
    return _records(spark, data_dir, "immunization")


def medication_request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build MedicationRequests with nested dosage and timing."""
    return _records(spark, data_dir, "medication")


def encounter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Encounters, each with a child PractitionerRole as its participant."""
    return _records(spark, data_dir, "encounter")


def diagnostic_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build DiagnosticReports, each with a child Observation that holds the result."""
    return _records(spark, data_dir, "diagnostic_report")


def vitals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vital sign Observations with parsed quantities and reference ranges."""
    return _records(spark, data_dir, "vitals")


def social_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build social history Observations, each with a child Practitioner as its performer."""
    return _records(spark, data_dir, "social_history")


def clinical_coverage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Coverages, each with one patient as beneficiary, subscriber and policy holder."""
    return _records(spark, data_dir, "coverage")


def explanation_of_benefit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ExplanationOfBenefits, each with parsed totals and a child Practitioner."""
    return _records(spark, data_dir, "explanation_of_benefit")


def invoice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Invoices, looking up each issuing Organization by name or creating it once."""
    return _records(spark, data_dir, "invoice")


def prior_authorization_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ServiceRequests from prior authorization rows."""
    return _records(spark, data_dir, "prior_authorization")


def care_plan_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build CarePlans, each with a child CareTeam, Goal and Condition."""
    return _records(spark, data_dir, "care_plan")


def care_team_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build CareTeams, each with a child CarePlan that references it."""
    return _records(spark, data_dir, "care_team")


def clinical_feeds_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row outcomes by tenant and feed when all feeds are loaded together.

    Rows may also reference patients and practitioners created in the same load.
    """
    clinical_df, resources_df = _read_clinical_rows_and_resources(spark, data_dir)
    feeds = list(FEEDS.values())
    return load.summarize_load(
        load.validate_rows(clinical_df, feeds, resources_df), feeds
    )


def rejected_clinical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected when loading all feeds, with their rejection reasons."""
    clinical_df, resources_df = _read_clinical_rows_and_resources(spark, data_dir)
    rejected_df = load.validate_rows(
        clinical_df, list(FEEDS.values()), resources_df
    ).dropna(subset="rejection")
    return rejected_df.selectExpr(
        "row_id", "tenant", "feed", "file_name", "rejection AS reason"
    )


def clinical_resource_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the resources from all feeds, including child resources, as FHIR JSON documents.

    `healthfeeds.jobs.exchange.write_documents` writes them to directories by tenant and type.
    """
    clinical_df, resources_df = _read_clinical_rows_and_resources(spark, data_dir)
    feeds = list(FEEDS.values())
    validated_df = load.validate_rows(
        ensure_parallelism(clinical_df), feeds, resources_df, count=clinical_df.count()
    )
    return load.documents(validated_df, feeds, resources_df)


def dangling_patient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced patient IDs missing from the store and flag those in the patient feed."""
    return patients.find_dangling_links(
        *_read_clinical_rows_and_resources(spark, data_dir)
    )


def patient_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored patient's record with counts, active codes and the latest vitals."""
    return patients.summarize_patient_records(
        *_read_clinical_rows_and_resources(spark, data_dir)
    )


def _read_clinical_rows_and_resources(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "clinical_rows", "stored_resources")


def _records(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    clinical_df, resources_df = _read_clinical_rows_and_resources(spark, data_dir)
    return load.build_records(clinical_df, FEEDS[feed], resources_df)
