"""Example-based tests for edge cases in the business rules."""

from datetime import UTC, date, datetime, timedelta

from healthfeeds.plans import deductibles
from healthfeeds.queries.broker import broker_coverage_load
from healthfeeds.queries.claims import allowed_amounts
from healthfeeds.queries.directory import directory_full_sync
from healthfeeds.queries.rates import negotiated_rate_documents, provider_price_lookup
from healthfeeds.sources.tables import read_table
from tests.support import read_landed_rows, numbered, values, write_tables

MIDNIGHT = datetime(2024, 6, 30, tzinfo=UTC)
CODE_LIST_ROWS = [{"row_id": 1, "sheet": "billing_codes", "code": "J1"}]


def make_entries(*unlabeled, key="type_text", **labeled):
    return [{"value": value} for value in unlabeled] + [
        {key: k, "value": v} for k, v in labeled.items()
    ]


def test_allowed_amounts_are_90_to_180_days_old_and_non_negative(spark, tmp_path):
    def make_line(age_days, amount, **fields):
        service_date = f"{MIDNIGHT - timedelta(age_days):%m/%d/%Y}"
        return {
            "svc_service_frm_date": service_date,
            "rev_allowed_amt": amount,
            **fields,
        }

    lines = [make_line(age, str(age)) for age in (89, 90, 90, 180, 181)] + [
        make_line(99, "-1"),
        make_line(99, ""),
    ]
    lines.append(
        make_line(
            99, "0", svc_cpt_code="9", svc_modifier_code="25", svc_modifier_3_code="59"
        )
    )
    common_fields = {
        "file_name": "a_b_c_20240630.txt",
        "prv_in_network_flag": "1",
        "prv_npi": "01.0",
    }
    lines = [common_fields | row | {"svc_hcpcs_code": "J1"} for row in lines]
    prices_df = allowed_amounts(
        spark, write_tables(tmp_path, claim_lines=lines, control_sheets=CODE_LIST_ROWS)
    )
    assert values(
        prices_df, "allowed_amount", "billing_code", "npi", "billing_class", "modifier"
    ) == [
        (0, "9", "1", "Dental", ["25", "59"]),
        (90, "J1", "1", "Dental", []),
        (180, "J1", "1", "Dental", []),
    ]


def test_provider_groups_are_inlined_in_order_and_counted_once(spark, tmp_path):
    prices = [{"negotiated_rate": 5.0, "negotiated_type": "negotiated"}]
    references = (["2", "1", "2"], None, ["1", "unknown"], [None])
    rates = [
        {"provider_references": ids, "negotiated_prices": prices} for ids in references
    ]
    groups = [
        {"provider_group_id": group_id, "provider_groups": [{"tin": tin, "npi": ["7"]}]}
        for group_id, tin in (("1", "overwritten"), ("2", "two"), ("1", "one"))
    ]
    file_fields = {"network": "east", "file_name": "june.json"}
    data_dir = write_tables(
        tmp_path,
        rate_items=numbered(
            "item_id", [{"negotiated_rates": rates}], billing_code="J1", **file_fields
        ),
        provider_refs=numbered("ref_id", groups, **file_fields),
        control_sheets=CODE_LIST_ROWS,
    )
    documents_df = negotiated_rate_documents(spark, data_dir)
    inlined = values(
        documents_df, "rate_index", "provider_groups.tin", "negotiated_prices.modifier"
    )
    assert inlined == [(0, ["two", "one", "two"], ["na"]), (1, [], ["na"])]
    assert values(provider_price_lookup(spark, data_dir)) == [
        ("east", "J1", "7", 5.0, 5.0, 1)
    ]


def test_remaining_deductibles(spark, tmp_path):
    columns = (
        "member_id",
        "dep_member_id",
        "date_range",
        "current_amount",
        "maximum_amount",
    )
    rows = [
        ("1000", None, "", "1", "500"),
        ("1000", "", "2024", "2", "500"),
        (" 01000.0", None, "2023", "200", "500"),
        ("1000", "100002", "2024", None, "500"),
        ("1001", None, "2024", "700", "500"),
        ("1002", None, "2024", "50", None),
        ("1003", "unknown", "2024", "0", "500"),
    ]
    rows = numbered(
        "row_id", [dict(zip(columns, row, strict=True)) for row in rows], file_name="a"
    )
    accumulators_df = read_table(
        spark, write_tables(tmp_path, accumulators=rows), "accumulators"
    )
    balances = values(
        deductibles.balances(accumulators_df), "subscriber_id", "deductible_value"
    )
    assert balances == [("100001", 300), ("100002", 500), ("100101", 0), ("100201", 0)]


def test_coverage_load_matches_patients_and_orders_identifiers(
    spark, small_dir, tmp_path
):
    # The applicant is synthetic test data.
    applicant = {"first_name": " ANN", "last_name": "lee", "birth_date": "1950-01-02"}
    rows = [
        {"plan_type": "IFP", "pid": "01"},
        {
            "plan_type": "MA",
            "policy_number": "P",
            "email": "N/A",
            "home_phone": "5550100",
        },
        {"plan_type": "MA", "pid": "99", "home_phone": "5550100"},
    ]
    patients = [
        {"tenant": "broker"},
        {
            "person_names": [{"given": ["Ann"]}, {"family": "Lee"}],
            "telecoms": make_entries("5550100"),
        },
        {"person_names": [{"given": ["Broker"], "family": "Unmatched Patients"}]},
    ]
    data_dir = write_tables(
        tmp_path,
        broker_rows=numbered(
            "row_id", rows, feed="coverage", medicare_id="M", **applicant
        ),
        stored_resources=numbered(
            "resource_id", patients, resource_type="Patient", tenant="DEFAULT"
        ),
        control_sheets=read_landed_rows(small_dir, "control_sheets"),
    )
    assert values(
        broker_coverage_load(spark, data_dir), "beneficiary", "identifiers.value"
    ) == [
        ("Patient/1", [None, None, None, "BROKER"]),
        ("Patient/2", [None, "P", None, "BROKER", "M"]),
        ("Patient/3", [None, "M", None, "BROKER"]),
    ]


def test_sync_yields_one_tagged_location_with_all_phones_per_roster_address(
    spark, tmp_path
):
    offices = [
        ("1 New St", "1"),
        ("1 NEW ST", "2"),
        ("2 Old St", "3"),
        ("3 Twin St", "4"),
    ] * 2
    roster = [
        {"serv_addr_line_1": line, "appt_phone_no": phone} for line, phone in offices
    ]
    tags = [("2 old st", "east"), ("3 Twin St", "east"), *[("3 Twin St ", "west")] * 2]
    locations = [
        {"address": {"line": line}, "identifiers": make_entries(tag)}
        for line, tag in tags
    ]
    common_fields = {
        "tenant": "directory",
        "resource_type": "Location",
        "telecoms": make_entries("0 3"),
    }
    data_dir = write_tables(
        tmp_path,
        roster_rows=numbered(
            "row_id", roster, file_name="a.zip", appt_phone_area_cd="0"
        ),
        stored_resources=numbered("resource_id", locations, **common_fields),
    )
    assert values(directory_full_sync(spark, data_dir).drop("resource_type")) == [
        ("roster", 1, "insert", ["roster", "west"], ["0 1", "0 2"], 1),
        ("stored", 1, "tag", ["east", "west"], ["0 3"], 0),
        ("stored", 2, "keep", ["east"], ["0 3"], 0),
        ("stored", 3, "keep", ["west"], ["0 3", "0 4"], 1),
    ]
