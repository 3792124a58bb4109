"""Test JSON export and parsing against Python's standard JSON parser."""

import json
from collections import Counter

import pytest

from healthfeeds.plans.stored import fhir_document
from healthfeeds.queries.clinical import clinical_resource_export
from healthfeeds.queries.clinical_sql import CLINICAL_FEEDS_LOAD
from healthfeeds.queries.control import json_amount_total
from healthfeeds.queries.store import resource_json_export
from healthfeeds.sources.tables import read_table
from tests.support import (
    read_landed_rows,
    collect_records,
    run_sql,
    values,
    write_tables,
)

# Synthetic inputs: objects with edge-case members, non-object values and malformed JSON.
EDGE_CASE_PROPS = [
    '{"a": 1, "b": -2.5e1, "c": "3", "d": true, "e": null, "f": [4], "g": {"h": 5}}',
    '{"a": 1, "a": 2, "b": 3, "b": "x", "\\u0061": 7}',
    ' {"quote\\"": 0.25, "brace": "}", "": 8, "back\\\\": 16}\n',
    '{"big": 123456789012345678901234567890e-25, "text": "NaN"}',
    *(
        "{}",
        "",
        " ",
        None,
        "[1]",
        "5",
        '"x"',
        "null",
        '[{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        "{a: 1}",
    ),
    *('{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', '{"a": {}}]', '{"a": 1,}'),
    *(
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": +1}',
        '{"a": .5}',
        '{"a": "line\nbreak"}',
        '{"a": "\\x"}',
    ),
]


def drop_empty_values(value):
    if isinstance(value, dict):
        value = {
            k: cleaned
            for k, v in value.items()
            if (cleaned := drop_empty_values(v)) is not None
        }
    elif isinstance(value, list):
        value = [
            cleaned
            for item in value
            if (cleaned := drop_empty_values(item)) is not None
        ]
    return None if value in ("", [], {}) else value


def leaves(value, name=None):
    if isinstance(value, dict | list):
        children = (
            value.items()
            if isinstance(value, dict)
            else ((name, item) for item in value)
        )
        return [leaf for key, child in children for leaf in leaves(child, key)]
    return [(name, value)]


def parse_strict_json_object(text):
    try:
        parsed = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def assert_totals_match(spark, data_dir):
    parsed = (
        parse_strict_json_object(row["props"])
        for row in read_landed_rows(data_dir, "events")
    )
    objects = [obj for obj in parsed if obj is not None]
    amounts = [
        value
        for obj in objects
        for value in obj.values()
        if type(value) in (int, float)
    ]
    expected = (len(objects), len(amounts), pytest.approx(sum(amounts), rel=1e-12))
    assert [tuple(row) for row in json_amount_total(spark, data_dir).collect()] == [
        expected
    ]


def test_amount_totals(spark, any_dir):
    assert_totals_match(spark, any_dir)


@pytest.mark.parametrize("texts", [EDGE_CASE_PROPS, []], ids=["odd", "none"])
def test_amount_totals_for_edge_case_and_empty_input(spark, tmp_path, texts):
    assert_totals_match(
        spark, write_tables(tmp_path, events=({"props": text} for text in texts))
    )


def test_stored_resources_round_trip_through_json_export(spark, any_dir):
    exported = {
        row.resource_id: row for row in resource_json_export(spark, any_dir).collect()
    }
    resources = read_landed_rows(any_dir, "stored_resources")
    assert len(exported) == len(resources)
    for resource in resources:
        row = exported[resource.pop("resource_id")]
        assert row.tenant == resource.pop("tenant")
        id_fields = {
            "resourceType": resource.pop("resource_type"),
            "id": str(row.resource_id),
        }
        expected = drop_empty_values(resource | id_fields | {"last_updated": None})
        assert json.loads(row.document) == expected
        assert "\n" not in row.document
        assert (row.top_keys, row.leaf_count) == (
            sorted(expected),
            len(leaves(expected)),
        )


def test_clinical_export_is_complete_and_all_references_resolve(spark, any_dir):
    rows = clinical_resource_export(spark, any_dir).collect()
    exported_keys = {(row.tenant, f"{row.resource_type}/{row.id}") for row in rows}
    assert len(exported_keys) == len(rows)

    counts = Counter(
        (row.tenant, row.feed) for row in rows if row.resource_type != "Organization"
    )
    summary = collect_records(run_sql(CLINICAL_FEEDS_LOAD, any_dir))
    assert counts == Counter(
        {(s["tenant"], s["feed"]): s["resources_written"] for s in summary}
    )

    known_keys = exported_keys | {
        (resource["tenant"], f"{resource['resource_type']}/{resource['resource_id']}")
        for resource in read_landed_rows(any_dir, "stored_resources")
    }
    for row in rows:
        document = json.loads(row.document)
        assert (document["resourceType"], document["id"]) == (row.resource_type, row.id)
        assert drop_empty_values(document) == document
        assert {
            (row.tenant, ref) for key, ref in leaves(document) if key == "reference"
        } <= known_keys


def test_lab_row_maps_to_diagnostic_report_and_observation(spark, tmp_path):
    patient = {"row_id": 9, "tenant": "t", "feed": "patient", "patient_id": "7"}
    lab = patient | {
        "row_id": 1,
        "feed": "diagnostic_report",
        "patient_id": "007.0",
        "note": "",
    }
    lab |= {
        "category": "LAB",
        "issued_date": "2024-06-01",
        "value": "101",
        "unit": "mg/dL",
    }
    lab |= {"result": "High", "reference_range": "70-99"}
    data_dir = write_tables(tmp_path, clinical_rows=[lab, patient], stored_resources=[])
    rows = clinical_resource_export(spark, data_dir).collect()

    documents = {row.resource_type: json.loads(row.document) for row in rows}
    assert documents["DiagnosticReport"] == {
        "resourceType": "DiagnosticReport",
        "id": "diagnosticreport-1",
        "identifier": [{"system": "data_source", "value": "clinic"}],
        "subject": {"reference": "Patient/patient-9"},
        "category": [{"text": "lab", "coding": [{"code": "lab", "display": "lab"}]}],
        "issued": "2024-06-01T00:00:00Z",
        "conclusion": "NA",
        "result": [{"reference": "Observation/observation-1"}],
    }
    assert documents["Observation"] == {
        "resourceType": "Observation",
        "id": "observation-1",
        "valueQuantity": {"value": 101.0, "unit": "mg/dL"},
        "interpretation": [
            {"text": "High", "coding": [{"code": "high", "display": "High"}]}
        ],
        "referenceRange": [{"low": {"value": 70.0}, "high": {"value": 99.0}}],
    }


def test_person_document_prefers_structured_names_over_plain_name(spark, tmp_path):
    # Synthetic names.
    person_names = [{"family": "Lee"}]
    cases = [
        ("Practitioner", person_names),
        ("Practitioner", []),
        ("Organization", person_names),
    ]
    rows = (
        {
            "resource_id": i,
            "resource_type": resource_type,
            "name": "Plain",
            "person_names": names,
        }
        for i, (resource_type, names) in enumerate(cases)
    )
    stored_df = read_table(
        spark, write_tables(tmp_path, stored_resources=rows), "stored_resources"
    )
    documents = values(stored_df.select("resource_id", fhir_document("resource_id")))
    assert [json.loads(text)["name"] for _, text in documents] == [
        person_names,
        "Plain",
        "Plain",
    ]
