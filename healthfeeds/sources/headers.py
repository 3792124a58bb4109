"""Map spreadsheet headers to canonical column names."""

import re
from collections.abc import Callable, Mapping

# Headers in the standard clinical files that differ from our column names by more than case and
# punctuation. They are listed by feed and spelled exactly as in the source files.
CLINICAL_HEADERS = {
    "Phone number": "phone",
    "DOB (MM/DD/YYYY)": "dob",
    "Address": "address_line",
    "Zipcode": "postal_code",
    "address_city": "city",
    "address_state": "state",
    "address_postal_code": "postal_code",
    "address_country": "country",
    "specialty_display": "specialty",
    "organzation_name/facility": "organization_name",
    "Allergy_Name": "name",
    "Start_time": "start_date",
    "End_time": "end_date",
    "Clinicalstatus": "status",
    "Condition_Name": "name",
    "Procedure Name": "name",
    "StartDate": "start_date",
    "Reason Code": "reason",
    "Immunization_Name": "name",
    "NDC_Code": "code",
    "Vaccine_Manufacturer": "manufacturer",
    "Vaccine_Lot_No": "lot_no",
    "Vaccine_Dose_No": "dose_no",
    "Vaccine_expiration_date": "expiration_date",
    "Notes": "note",
    "Time": "time_of_day",
    "Encounter_Type": "type",
    "Facility_Name": "facility",
    "Provider_Speciality": "specialty",
    "Category_Code": "category",
    "Loinc_Code": "code",
    "Issuer_of_the_Report": "issuer",
    "Lab_Result": "result",
    "Test_Result": "result",
    "Onset Time": "start_date",
    "Coverage_Type": "type",
    "Issuer_Organization": "issuer",
    "Services_in_Coverage": "services",
    "Total_Amount": "amount",
    "Claim_Type": "type",
    "Total_Claim_Amount": "amount",
    "Procedure": "name",
    "Procedure Code": "code",
    "Provider_Number": "phone",
    "total Due Amount": "amount",
    "Service Location": "location",
    "Service Start Date": "start_date",
    "Service End Date": "end_date",
    "Diagnosis Name": "diagnosis",
    "Interventions/ Activities": "activities",
    "Org. Name": "organization_name",
    "Telephone ": "phone",
    "Associated careplan name": "care_plan_name",
    "Associated careplan activites": "activities",
}

# Header aliases accepted in layout and rule sheets.
SHEET_HEADERS = {
    "column": "column_name",
    "expect_column_values_to_not_be_null": "expect_not_null",
    "expect_column_values_to_be_null": "expect_null",
    "expect_column_values_to_be_unique": "expect_unique",
}


def make_header_mapper(header_aliases: Mapping[str, str]) -> Callable[[str], str]:
    """Return a function that maps a header to its column name, ignoring case and punctuation.

    Unknown headers fall back to their normalized form: ``First name`` becomes ``first_name``.
    """
    column_map = {
        _normalize_header(header): column for header, column in header_aliases.items()
    }
    return lambda header: column_map.get(
        _normalize_header(header), _normalize_header(header)
    )


def _normalize_header(header: str) -> str:
    return "_".join(re.findall(r"[^\W_]+", header.lower()))
