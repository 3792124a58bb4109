"""Small synthetic tables covering edge cases that are rare or absent in the sample tables.

All people, contact details and numbers are fictional.
"""

import random
from pathlib import Path

from tests.support import numbered, write_tables


def write_small_tables(output_dir: Path) -> str:
    file_metadata = {"network": "east", "file_name": "june.json"}
    return write_tables(
        output_dir,
        claim_lines=_claim_lines(),
        rate_items=numbered("item_id", _rate_items(), **file_metadata),
        provider_refs=numbered("ref_id", _provider_references(), **file_metadata),
        control_sheets=numbered(
            "row_id", [{"code": c} for c in "ABC"], sheet="billing_codes"
        ),
        stored_resources=numbered(
            "resource_id", [*_patients(), *_organizations()], tenant="a"
        ),
        clinical_rows=numbered("row_id", _clinical_rows(), tenant="a"),
        events=[{"props": text} for text in ('{"a": 1, "a": 2.5}', "{}", "[1]", None)],
    )


def _claim_lines() -> list[dict]:
    rng = random.Random(7)
    rows = [
        (
            str(npi),
            rng.choice("AAAB"),
            f"{rng.uniform(90, 110) * (1 + npi // 10):.2f}",
            "900",
        )
        for npi in range(40)
        for _ in range(8)
    ]
    rows += [
        rows[0],
        (" 01.0", "A", "5.005", "6"),
        ("UNKNOWN", "only", "999999999999.99", "1"),
    ]
    rows += [("2", "A", amount, "0") for amount in ("0", "-1", "", None, "ten")]
    cols = ("prv_npi", "svc_hcpcs_code", "rev_allowed_amt", "rev_billed_amt")
    return [
        dict(zip(cols, row, strict=True), file_name="a.txt", svc_cpt_code="")
        for row in rows
    ]


def _rate_items() -> list[dict]:
    references = {
        "A": [["large", "0"], ["0", "0"], ["unknown"]],
        "B": [[], None],
        "C": [["none"]],
    }
    rates = {
        code: [{"provider_references": r} for r in ids]
        for code, ids in references.items()
    }
    return [
        {"billing_code": code, "negotiated_rates": [None, *rates[code]]}
        for code in rates
    ]


def _provider_references() -> list[dict]:
    """Build chained groups with TINs that look like NPIs, a large group, and unlinked groups."""
    groups = {
        str(i): [{"npi": [str(i), str(i + 1)], "tin": str(i + 50)}] for i in range(30)
    }
    groups["large"] = [{"npi": [str(npi) for npi in range(50, 900)], "tin": "hub"}] * 2
    groups["untied"] = [
        None,
        {"npi": ["x", "y", "", None], "tin": ""},
        {"npi": None, "tin": "t"},
    ]
    groups["none"] = None
    return [
        {"provider_group_id": key, "provider_groups": items}
        for key, items in groups.items()
    ]


def _patients() -> list[dict]:
    def make_patient(*contacts, dob="1970-01-01", **fields):
        telecoms = [None, *({"value": contact} for contact in contacts)]
        return {
            "resource_type": "Patient",
            "birth_date": dob,
            "telecoms": telecoms,
            **fields,
        }

    return [
        make_patient(
            identifiers=[{"value": "007"}],
            person_names=[{"given": ["", None], "prefix": []}],
        ),
        *(
            make_patient(f"P{i}@MAIL.EXAMPLE", f" p{i + 1}@mail.example")
            for i in range(30)
        ),
        *(make_patient(placeholder) for placeholder in ("000", "NaN", " ", None) * 2),
        *(make_patient("p1@mail.example", dob=dob) for dob in ("1970-02-30", None) * 2),
        make_patient("p1@mail.example", tenant="b", active=False),
    ]


def _organizations() -> list[dict]:
    names = [
        "Example Valley Care & Rehabilitation",
        " EXAMPLE VALLEY,  CARE and REHABILITATION",
    ]
    names += [f"{names[0]} 2", "Unrelated Clinic", "a😀b", "a😀b", "ab", "ab", "", None]
    organizations = [{"resource_type": "Organization", "name": name} for name in names]
    return [*organizations, organizations[0] | {"tenant": "b"}]


def _clinical_rows() -> list[dict]:
    return [
        *(
            {"feed": feed, "patient_id": "7.0"}
            for feed in ("encounter", "social_history", "other")
        ),
        {"feed": "procedure", "patient_id": "7", "tenant": "b"},
        {"feed": "care_plan", "goal": ""},
        *(
            {"feed": "invoice", "organization_name": name}
            for name in ("New", "new ", "AB", " ")
        ),
    ]
