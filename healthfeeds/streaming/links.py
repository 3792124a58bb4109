"""Incrementally link broker coverages to patients and plans as all three arrive."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from healthfeeds import filesystem
from healthfeeds.functions.text import first_matching_reason
from healthfeeds.jobs.lookups import StoredPatients, StoredPlans
from healthfeeds.operators.joins import union_by_name
from healthfeeds.operators.mapping import MappingRules
from healthfeeds.plans import broker as feeds
from healthfeeds.plans.broker import PERSON_TARGETS, Broker
from healthfeeds.plans.resources import FEED, STORED
from healthfeeds.plans.settlement import PLAN_KEYS, plan_keys
from healthfeeds.scratch import local_table, materialize
from healthfeeds.sinks.indexes import Seekers
from healthfeeds.sinks.tables import Table
from healthfeeds.streaming.runner import run_streams
from healthfeeds.tasks import write_concurrently

_LINKS_SCHEMA = """
    row_id bigint, state string, patient_id bigint, match_method string, plan_origin string,
    plan_id bigint"""


def maintain_broker_links(
    rows: DataFrame,
    resources: DataFrame,
    rules: Mapping[str, MappingRules],
    folder: str,
    *,
    broker: Broker = Broker(),
    every: str | None = None,
) -> DataFrame:
    """Maintain links from a stream of broker rows to a stream of resources, and return the table.

    A coverage row is 'linked' once it has a non-placeholder patient and a plan, and 'waiting' until
    then, with no timeout. A stored plan takes precedence over one from the plan feed. A row with
    an invalid birth date is 'rejected' and quarantined.

    Patients, plans and coverage rows are each indexed by join key hash. New coverages probe the
    patient and plan indexes, while changed patients and plans probe the coverage index for earlier
    rows whose best match may have changed. Only those rows are evaluated, so the result does not
    depend on arrival order or micro-batch size, and tasks are stateless.
    """
    spark = rows.sparkSession
    path = partial(filesystem.join, folder)
    patients = StoredPatients(spark, path("patients"), broker)
    plans = StoredPlans(spark, path("plans"), broker.tenant)
    coverage_index = Seekers.like(
        _select_lookup_keys(
            feeds.map_coverage_rows(local_table(spark, [], rows.schema), rules), broker
        ),
        path("coverages"),
        filed=concat(patients.filed_hashes(), plans.filed_hashes()),
        asked=concat(patients.asked_hashes(), plans.asked_hashes()),
    )
    links = Table(spark, path("links"), ["row_id"], _LINKS_SCHEMA)
    quarantine = Table(spark, path("quarantine"))

    def update_links(
        batch: DataFrame, resource_changes: DataFrame, load_id: str
    ) -> None:
        coverages = feeds.map_coverage_rows(batch, rules)
        invalid_rows = coverages.filter(feeds.has_bad_birth_date())
        write_concurrently(
            spark,
            partial(patients.update, resource_changes, load_id),
            partial(
                plans.update,
                resource_changes,
                load_id,
                _extract_plans(batch, rules, broker),
            ),
            partial(
                coverage_index.add, _select_lookup_keys(coverages, broker), load_id
            ),
            partial(
                quarantine.append,
                invalid_rows.withColumn("reason", lit("bad_birth_date")),
                load_id,
            ),
        )
        affected = coverage_index.added_by(load_id)
        changed_keys = patients.changed_by(load_id).union(plans.changed_by(load_id))
        if (
            to_reprocess := coverage_index.concerned_by(changed_keys, load_id)
        ) is not None:
            affected = materialize(union_by_name([affected, to_reprocess]), "due")
        rejected = quarantine.written_by(load_id).select(
            "row_id", lit("rejected").alias("state")
        )
        links.upsert(
            union_by_name([_resolve_links(affected, patients, plans), rejected]),
            load_id,
        )

    run_streams([rows, resources], folder, update_links, every)
    return links.read()


def _select_lookup_keys(coverages: DataFrame, broker: Broker) -> DataFrame:
    """Select the patient and plan lookup keys of coverage rows with a valid birth date."""
    fields = feeds.coverage_fields()
    key_inputs = {name: fields[name] for name in ("identifiers", "class_value")}
    keyed = (
        coverages.filter(~feeds.has_bad_birth_date())
        .withColumns(key_inputs)
        .withColumns(plan_keys())
    )
    return keyed.select(
        "row_id", *PERSON_TARGETS, lit(broker.tenant).alias("tenant"), *PLAN_KEYS
    )


def _extract_plans(
    rows: DataFrame, rules: Mapping[str, MappingRules], broker: Broker
) -> DataFrame:
    tenant = lit(broker.tenant).alias("tenant")
    resource_id = col("row_id").alias("resource_id")
    return feeds.build_insurance_plans(rows, rules).select(
        tenant, resource_id, "identifiers", "extensions"
    )


def _resolve_links(
    coverages: DataFrame, patients: StoredPatients, plans: StoredPlans
) -> DataFrame:
    matched = feeds.match_patients(coverages, patients.narrowed_to(coverages))
    plan = col("first_holder.plan_id")
    is_linked = plan.isNotNull() & (col("match_method") != "placeholder")
    link_columns = {
        "state": first_matching_reason({"linked": is_linked}, "waiting"),
        "plan_origin": first_matching_reason(
            {FEED: plan["is_new"], STORED: ~plan["is_new"]}
        ),
        "plan_id": plan["number"],
    }
    return plans.narrowed_to(coverages).look_up(matched).withColumns(link_columns)
