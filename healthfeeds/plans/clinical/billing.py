"""Billing feeds: insurance coverage, explanations of benefit and invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnotnull, lit, transform, when

from healthfeeds.functions.elements import (
    concept_without_display,
    concept_from_text,
    coding,
    codeable_concept,
    display,
    element,
    extension,
    given,
    listed,
    record,
    reference,
    period_if_started,
    system_value,
    texts,
)
from healthfeeds.functions.measures import split_money
from healthfeeds.functions.text import (
    as_integer,
    as_number,
    folded,
    recode,
    trim_to_null,
)
from healthfeeds.operators.joins import lookup_join
from healthfeeds.operators.selection import keep_first
from healthfeeds.plans.clinical.feed import (
    PATIENT_LINK,
    Feed,
    Fields,
    Source,
    rename,
    take,
)
from healthfeeds.plans.stored import cited_id, filter_by_type


def _coverage_fields(source: Source) -> Fields:
    patient = PATIENT_LINK.reference()
    return {
        "beneficiary": patient,
        "subscriber": patient,
        "policy_holder": patient,
        "identifier": listed(
            source.identifier(),
            system_value("Policy-Number", "policy_number"),
            system_value("Plan-Id", "plan_id"),
        ),
        "status": "status",
        "type": codeable_concept("type"),
        "subscriber_id": "subscriber_id",
        "relationship": codeable_concept("relationship"),
        "payor": listed(display("issuer")),
        "period": period_if_started("start_date", "end_date"),
        "plan_class": listed(
            element(name="plan_name", type=codeable_concept("plan_type"))
        ),
        "cost_to_beneficiary": listed(
            element(type=codeable_concept("services"), value=as_number("amount"))
        ),
    }


def _split_coverage(fields: Fields) -> dict[str, Fields]:
    fields["class"] = fields.pop("plan_class")
    fields["cost_to_beneficiary"] = transform(
        fields["cost_to_beneficiary"],
        lambda cost: record(
            type=cost["type"], value_money=element(value=cost["value"])
        ),
    )
    return {}


COVERAGE = Feed(
    name="coverage",
    resource_type="Coverage",
    record=_coverage_fields,
    split=_split_coverage,
    links_to=PATIENT_LINK,
)


def _total_entry(category: str, column: str) -> Column:
    value, currency = split_money(column)
    return given(value, record(category=lit(category), value=value, currency=currency))


def _explanation_of_benefit_fields(source: Source) -> Fields:
    return {
        "patient": PATIENT_LINK.reference(),
        "status": recode("status", {"Active": "active"}, "status"),
        "created": "recorded_on",
        "claim_number": "claim_number",
        "type": given("type", record(coding=coding("type", "type"))),
        "total": listed(
            _total_entry("submitted", "amount"),
            _total_entry("paidtoprovider", "paid_to_provider"),
        ),
        "billable_period": period_if_started("start_date", "end_date"),
        "diagnosis": listed(concept_from_text("diagnosis", "diagnosis_code")),
        "procedure": listed(concept_from_text("name", "code")),
        "provider_id": source.new_id("Practitioner"),
        "provider_name": texts("provider"),
        "provider_phone": "phone",
    }


def _split_explanation_of_benefit(fields: Fields) -> dict[str, Fields]:
    fields["claim"] = element(identifier=element(value=fields.pop("claim_number")))
    fields["total"] = transform(
        fields["total"],
        lambda total: record(
            category=concept_without_display(total["category"]),
            amount=total.dropFields("category"),
        ),
    )
    fields["diagnosis"] = listed(
        element(diagnosis_codeable_concept=get(fields["diagnosis"], 0))
    )
    fields["procedure"] = listed(
        element(procedure_codeable_concept=get(fields["procedure"], 0))
    )
    provider = take(fields, id="provider_id", name="provider_name")
    provider["telecom"] = listed(system_value("phone", fields.pop("provider_phone")))
    fields["provider"] = reference("Practitioner", provider["id"])
    return {"Practitioner": provider}


EXPLANATION_OF_BENEFIT = Feed(
    name="explanation_of_benefit",
    resource_type="ExplanationOfBenefit",
    record=_explanation_of_benefit_fields,
    split=_split_explanation_of_benefit,
    children_per_row=1,
    links_to=PATIENT_LINK,
)


def with_issuers(invoices: DataFrame, stored: DataFrame, source: Source) -> DataFrame:
    """Look up each invoice's Organization by tenant and name, or assign a new one per name.

    Adds ``issuer_id``, ``issuer_name`` and ``stored_issuer_id``. A new issuer takes its id and
    name from the first invoice that references it; ``creates_issuer`` flags that invoice.
    """
    join_keys = ["tenant", "issuer_key"]
    invoices = invoices.withColumn("issuer_key", folded("organization_name"))
    stored_issuers = filter_by_type(stored, "Organization").select(
        "tenant", folded("name"), lit(False), "resource_id", cited_id(stored), "name"
    )
    new_id = source.new_id("Organization")
    invoice_issuers = invoices.select(
        *join_keys, lit(True), "row_id", new_id, "organization_name"
    )
    candidates = stored_issuers.union(invoice_issuers).toDF(
        *join_keys, "is_new", "number", "issuer_id", "issuer_name"
    )

    is_new = col("is_new")
    numeric_id = col("number")
    issuer_columns = {
        "stored_issuer_id": when(~is_new, numeric_id),
        "creates_issuer": is_new & (numeric_id == col("row_id")),
    }
    issuers = keep_first(candidates, join_keys, ["is_new", "number"])
    return (
        lookup_join(invoices, issuers, join_keys)
        .withColumns(issuer_columns)
        .drop("is_new", "number")
    )


def _invoice_fields(source: Source) -> Fields:
    total = as_integer("amount").cast("bigint")
    return {
        "identifier": listed(
            source.identifier(), system_value("invoice_id", "bill_id")
        ),
        "status": "status",
        "bill_date": "bill_date",
        "total_net": total,
        "total_gross": total,
        "extension": listed(
            extension("paymentStatus", "payment_status"),
            extension("payment_date", "payment_date"),
        ),
        "issuer": reference("Organization", "issuer_id"),
        "stored_issuer_id": "stored_issuer_id",
        "issuer_name": "issuer_name",
    }


def _invoice_rejection_rules() -> dict[str, Column]:
    return {
        "no_issuer": trim_to_null("organization_name").isNull(),
        "bad_amount": isnotnull("amount") & as_integer("amount").isNull(),
    }


def _split_invoice(fields: Fields) -> dict[str, Fields]:
    rename(fields, date="bill_date")
    del fields["stored_issuer_id"]
    for total_field in ("total_net", "total_gross"):
        fields[total_field] = element(value=fields[total_field])
    fields["extension"] = transform(
        fields["extension"],
        lambda entry: record(url=entry["url"], value_string=entry["value"]),
    )
    new_issuer_id = when(col("creates_issuer"), col("issuer_id"))
    return {"Organization": {"id": new_issuer_id, "name": fields.pop("issuer_name")}}


INVOICE = Feed(
    name="invoice",
    resource_type="Invoice",
    record=_invoice_fields,
    split=_split_invoice,
    rejections=_invoice_rejection_rules,
    prepare=with_issuers,
)
