"""Test the audits, claim ledger and hourly stream on synthetic rows with hand-computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from healthfeeds.queries.catalog import QUERIES
from healthfeeds.sinks.tables import Table
from healthfeeds.sources.tables import stream_table
from healthfeeds.streaming.clinical import maintain_hourly_counts
from tests.support import (
    numbered,
    read_output,
    values,
    run_with_injected_failures,
    write_tables,
)

SHEETS = numbered(
    "row_id",
    [
        {"sheet": "billing_codes", "code": "A"},
        {"sheet": "networks", "src": "N", "tgt": "north"},
        {"sheet": "networks", "src": "E", "tgt": "east"},
    ],
)


def run(spark, tmp_path, name, **tables):
    return values(
        QUERIES[name](spark, write_tables(tmp_path, control_sheets=SHEETS, **tables))
    )


def make_edi_lines(**files: str) -> list[dict]:
    lines = (
        {"file_name": name, "line": f"{s}~"}
        for name in files
        for s in files[name].split()
    )
    return numbered("line_id", lines)


def test_claim_filter_audit_counts_lines_by_first_failed_rule(spark, tmp_path):
    valid_line = {
        "file_name": "a_b_c_20240630.txt",
        "prv_in_network_flag": "1",
        "prv_npi": "1",
        "svc_hcpcs_code": "A",
        "svc_service_frm_date": "04/01/2024",
        "rev_allowed_amt": "10",
    }
    cases = {
        "bad_amount": {"rev_allowed_amt": "ten"},
        "bad_date": {"svc_service_frm_date": "2024-04-01"},
        "kept": {},
        "negative_amount": {"rev_allowed_amt": "-1"},
        "network_flag": {"prv_in_network_flag": "0", "prv_npi": ""},
        "no_npi": {"prv_npi": "UNKNOWN", "svc_hcpcs_code": "B"},
        "too_old": {"svc_service_frm_date": "01/01/2024"},
        "too_recent": {"svc_service_frm_date": "04/02/2024"},
        "unlisted_code": {"svc_hcpcs_code": "B"},
        "undated_file": {"file_name": "backlog.txt"},
    }
    lines = [valid_line | overrides for overrides in cases.values()] * 2
    actual = run(spark, tmp_path, "claim_filter_audit", claim_lines=lines)
    totals = {"bad_amount": 0, "negative_amount": -2}
    assert [row[1:] for row in actual] == [
        (reason, 2, totals.get(reason, 20)) for reason in cases
    ]


def test_price_file_audits_report_counts_and_unresolved_references(spark, tmp_path):
    rates = [
        {"provider_references": ["1", "9", "9"]},
        None,
        {"provider_references": [None, "9"]},
    ]
    items = [{"billing_code": code, "negotiated_rates": rates} for code in "AB"] + [{}]
    groups = [{"provider_group_id": "1"}] * 2 + [
        {"provider_group_id": "9", "file_name": "g"}
    ]
    tables = {
        "rate_items": numbered("item_id", items, network="n", file_name="f"),
        "provider_refs": numbered("ref_id", groups, network="n", file_name="f"),
    }
    assert run(spark, tmp_path, "price_file_audit", **tables) == [
        ("n", "f", 3, 2, 6, 1, 3, 2, 1),
        ("n", "g", 0, 0, 0, 0, 0, 1, 0),
    ]
    assert run(spark, tmp_path, "unresolved_provider_references", **tables) == [
        ("n", "f", "", 2, 2, 2, 1),
        ("n", "f", "9", 6, 4, 2, 1),
    ]


def test_enrollment_audit_reports_each_transaction_outcome(spark, tmp_path):
    lines = make_edi_lines(
        f="ST NM1*IL*1 NM1*IL*2 REF*ZZ*N SE X ST SE ST REF*ZZ*n SE ST NM1*IL*3"
    )
    assert run(spark, tmp_path, "enrollment_transaction_audit", edi_lines=lines) == [
        (1, "f", 5, 2, "2", "N", "loaded"),
        (7, "f", 2, 0, None, None, "no_network"),
        (9, "f", 3, 0, None, "n", "unknown_network"),
        (12, "f", 2, 1, "3", None, "unclosed"),
    ]


def test_roster_audit_counts_rows_before_and_after_each_deduplication_stage(
    spark, tmp_path
):
    phone = {"appt_phone_area_cd": "1", "appt_phone_no": "2"}
    rows = [
        {"prov_npi": "07", "serv_name": "A&B", "serv_addr_line_1": "Main St", **phone},
        {"prov_npi": "7.0", "serv_name": "aandb", "serv_addr_line_1": " MAIN ST "},
        {"prov_npi": "x", "serv_name": "AandB", **phone},
    ]
    roster = numbered("row_id", rows, file_name="f")
    assert run(spark, tmp_path, "roster_dedupe_audit", roster_rows=roster) == [
        ("f", "location", 3, 2, 1, 2),
        ("f", "organization", 3, 2, 0, 2),
        ("f", "phone", 3, 2, 2, 1),
        ("f", "practitioner", 3, 2, 1, 2),
    ]


def test_reports_dangling_patient_references(spark, tmp_path):
    refs = [
        ("vitals", "1"),
        ("vitals", "02"),
        ("allergy", "2"),
        ("patient", "2"),
        ("vitals", "x"),
    ]
    rows = numbered(
        "row_id", ({"feed": f, "patient_id": p} for f, p in refs), tenant="a"
    )
    existing_patient = {"resource_type": "Patient", "identifiers": [{"value": "1.0"}]}
    stored_resources = numbered("resource_id", [existing_patient], tenant="a")
    tables = {"clinical_rows": rows, "stored_resources": stored_resources}
    assert run(spark, tmp_path, "dangling_patient_links", **tables) == [
        ("a", "", 1, ["vitals"], 5, False),
        ("a", "2", 2, ["allergy", "vitals"], 2, True),
    ]


def test_ledger_deduplicates_resent_claims_and_uses_effective_enrollment(
    spark, workspace, tmp_path
):
    def make_enrollment(member_id, network):
        return f"ST NM1*IL*{member_id} REF*ZZ*{network} SE "

    may_file = "e_834_20240501_b"
    june_file = "e_834_20240601"
    files = {
        "e_834_20240501_a": make_enrollment(2, "N"),
        may_file: make_enrollment(1, "E")
        + make_enrollment(1, "N")
        + make_enrollment(3, "N"),
        june_file: make_enrollment(1, "E"),
        "undated": make_enrollment(2, "N"),
    }
    cols = "clm_id file_name mem_id svc_service_frm_date rev_allowed_amt".split()
    lines = [
        ("a", "x1", "1", "05/31/2024", "99"),
        *[("a", "x2", "1", "05/31/2024", "10")] * 2,
        ("a", "x2", "1", "05/01/2024", "-3"),
        ("b", "x1", "2", "05/02/2024", "5"),
        ("c", "x1", "1", "04/30/2024", "?"),
        ("d", "x1", "", "06/01/2024", "1"),
        ("", "x1", "1", "06/01/2024", "1"),
    ]
    claims = [dict(zip(cols, line, strict=True), clm_line_no="1") for line in lines]
    costs = run(
        spark,
        tmp_path,
        "network_member_costs",
        claim_lines=claims,
        edi_lines=make_edi_lines(**files),
    )
    assert costs == [
        (may_file, "north", date(2024, 5, 1), 2, 1, 2, Decimal(7), 3.5),
        (june_file, "east", date(2024, 6, 1), 1, 0, 0, Decimal(0), 0.0),
    ]

    ledger_df = run_with_injected_failures(
        lambda: QUERIES["claim_ledger"](spark, str(tmp_path), workspace.root), 2
    )
    assert values(ledger_df, "clm_id", "allowed_amount", *ledger_df.columns[-3:]) == [
        ("a", -3, may_file, "north", "enrolled"),
        ("a", 10, may_file, "north", "enrolled"),
        ("b", 5, may_file, None, "not_enrolled"),
        ("c", None, None, None, "unknown"),
        ("d", 1, june_file, None, "unknown"),
    ]
    quarantined_df = read_output(spark, workspace.path("quarantine", "ledger_lines"))
    assert values(quarantined_df, "reason") == ["no_claim_id"]


def test_hourly_counts_handle_backlog_and_restart(spark, workspace, tmp_path):
    (source_dir := tmp_path / "clinical_rows.parquet").mkdir()

    def write_batch(batch_id: int, *files: tuple[str, int, int]) -> None:
        rows = (
            {
                "file_name": name,
                "modified_at": datetime(2024, 6, 1, hour, minute, tzinfo=UTC),
            }
            for name, hour, minute in files
        )
        batch = numbered("row_id", rows, tenant="a", feed="vitals")
        staged_file = Path(
            write_tables(tmp_path / str(batch_id), clinical_rows=batch), source_dir.name
        )
        (source_dir / f"{batch_id}.parquet").write_bytes(staged_file.read_bytes())

    def run_stream():
        stream_df = stream_table(spark, tmp_path, "clinical_rows", batch_bytes=1)
        counts_df = maintain_hourly_counts(stream_df, workspace.root)
        return values(counts_df, "arrival_hour", "row_count", "file_count")

    write_batch(0, ("a.csv", 9, 59), ("b.csv", 10, 0))
    write_batch(1, ("b.csv", 10, 0))
    assert run_stream() == [(9, 1, 1), (10, 2, 1)]
    assert len(Table(spark, workspace.path("hours")).loads()) == 2
    write_batch(2, ("late.csv", 9, 0), ("a.csv", 9, 59))
    assert run_with_injected_failures(run_stream) == [(9, 3, 2), (10, 2, 1)]
