"""One schema per resource type, merged from the fields that all feeds produce for that type."""

from collections import defaultdict
from functools import cache

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from healthfeeds.operators.joins import union_by_name
from healthfeeds.plans import broker
from healthfeeds.plans.clinical import FEEDS, load
from healthfeeds.schemas import STORED_RESOURCES
from healthfeeds.scratch import local_table


@cache
def resource_schemas(spark: SparkSession) -> dict[str, StructType]:
    """Return the schema of each resource type, derived from the builders to prevent schema drift."""
    empty_rows = local_table(
        spark, [], "row_id bigint, tenant string, feed string, file_name string"
    )
    empty_store = local_table(spark, [], STORED_RESOURCES)

    dfs_by_type = defaultdict(list)
    for feed in FEEDS.values():
        accepted = load.prepare_accepted_rows(
            load.validate_rows(empty_rows, [feed], empty_store), feed, empty_store
        )
        for resource_type, resources in load.resources(accepted, feed).items():
            dfs_by_type[resource_type].append(resources)
    empty_patient_index = broker.PatientIndex.of(empty_store)
    coverages = broker.coverages(
        broker.validate_coverages(empty_rows, {}, empty_patient_index)
    )
    dfs_by_type["Coverage"].append(broker.to_fhir_coverages(coverages))
    dfs_by_type["InsurancePlan"].append(
        broker.to_fhir_plans(broker.build_insurance_plans(empty_rows, {}))
    )
    return {
        name: union_by_name(dfs).schema.toNullable()
        for name, dfs in dfs_by_type.items()
    }
