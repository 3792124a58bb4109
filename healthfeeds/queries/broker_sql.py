"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.broker`."""

from healthfeeds.queries.forms_sql import (
    as_id,
    as_integer,
    as_iso_date,
    as_money,
    format_each,
    normalize_text,
    to_utc,
    null_if_missing,
    trimmed,
)

_COLUMN_PARSERS = {
    "transaction_id": as_id,
    "pid": as_id,
    "csr_tier": as_integer,
    "premium": as_money,
    "birth_date": as_iso_date,
    "effective_date": as_iso_date,
    "end_date": as_iso_date,
}
_MALFORMED_COLUMN_CASES = ", ".join(
    f"CASE WHEN {null_if_missing(name)} IS NOT NULL AND {parse(name)} IS NULL THEN '{name}' END"
    for name, parse in _COLUMN_PARSERS.items()
)

BROKER_TYPED_SCAN = f"""
SELECT row_id,
    {", ".join(f"{parse(name)} AS {name}" for name, parse in _COLUMN_PARSERS.items())},
    {null_if_missing("zip")} AS zip,
    list_sort([name FOR name IN [{_MALFORMED_COLUMN_CASES}] IF name IS NOT NULL]) AS bad_columns
FROM broker_rows"""

PRESENT_CELLS = f"""
SELECT row_id, column_name, cell
FROM broker_rows
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, feed, file_name, modified_at))))
WHERE {null_if_missing("cell")} IS NOT NULL"""

MAP_BY_SHEET = f"""
WITH rules AS (
    SELECT sheet, src, tgt, fixed_values
    FROM control_sheets
    WHERE tgt <> '' AND (src <> '' OR fixed_values <> '')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sheet, tgt)
), by_row AS (
    SELECT row_id, map(list(column_name), list(cell)) AS cells FROM ({PRESENT_CELLS}) GROUP BY ALL
), sourced AS (
    SELECT row_id, src, tgt, fixed_values,
        [cells[{trimmed("name")}] FOR name IN string_split(src, if(src LIKE '%+%', '+', '/'))]
            AS parts
    FROM broker_rows JOIN rules ON sheet = feed || '_mapping' LEFT JOIN by_row USING (row_id)
)
SELECT row_id, tgt AS target, CASE
    WHEN fixed_values <> '' THEN fixed_values
    WHEN src NOT LIKE '%+%' THEN list_any_value(parts)
    WHEN list_count(parts) = len(parts) THEN array_to_string(parts, ' ') END AS value
FROM sourced"""

TARGETS = f"""
SELECT row_id, feed, file_name, coalesce(targets, MAP {{}}) AS t
FROM broker_rows LEFT JOIN (
    SELECT row_id, map(list(target), list(value)) AS targets FROM ({MAP_BY_SHEET}) GROUP BY ALL
) USING (row_id)"""

BATCH_ROWS = f"""
SELECT row_id, feed, CAST({to_utc("modified_at")} AS DATE) AS batch_day FROM broker_rows"""

VALIDATION_REPORT = f"""
WITH rules AS (
    SELECT DISTINCT sheet, column_name, replace(heading, 'expect_', '') AS expectation
    FROM control_sheets UNPIVOT (mark FOR heading IN (expect_not_null, expect_null, expect_unique))
    WHERE mark <> '' AND column_name <> ''
), checked AS (
    SELECT feed, batch_day, column_name, expectation, cell,
        count(cell) OVER (PARTITION BY feed, batch_day, column_name, expectation, cell) AS copies
    FROM ({BATCH_ROWS})
    JOIN rules ON sheet = feed || '_rules'
    LEFT JOIN ({PRESENT_CELLS}) USING (row_id, column_name)
), counted AS (
    SELECT feed, batch_day, column_name, expectation,
        count(*) AS element_count,
        count(*) FILTER (CASE expectation
            WHEN 'not_null' THEN cell IS NULL WHEN 'null' THEN cell IS NOT NULL
            ELSE copies > 1 END) AS unexpected_count,
        count(*) FILTER (expectation <> 'unique' OR cell IS NOT NULL) AS judged
    FROM checked
    GROUP BY feed, batch_day, column_name, expectation
)
SELECT feed, batch_day, column_name, expectation,
    unexpected_count = 0 AS success, element_count, unexpected_count,
    if(judged = 0, 0, 100 * unexpected_count / judged) AS unexpected_percent
FROM counted"""

VALIDATION_GATE = f"""
SELECT row_id, feed, batch_day,
    CAST(count(*) FILTER (NOT success) AS INTEGER) AS failed_rules,
    if(failed_rules > 0, 'validation_fail', 'validation_success') AS route
FROM ({BATCH_ROWS}) LEFT JOIN ({VALIDATION_REPORT}) USING (feed, batch_day)
GROUP BY row_id, feed, batch_day"""

MATCH_BROKER_PATIENTS = f"""
WITH people AS (
    SELECT resource_id,
        [{normalize_text("given")} FOR given IN flatten([e.given FOR e IN person_names])] AS givens,
        [{normalize_text("entry.family")} FOR entry IN person_names] AS families,
        [{normalize_text("entry.value")} FOR entry IN telecoms] AS contacts
    FROM stored_resources
    WHERE resource_type = 'Patient' AND tenant = 'DEFAULT'
), sought AS (
    SELECT row_id,
        t['pid'] AS pid,
        {normalize_text("t['first_name']")} AS given,
        {normalize_text("t['last_name']")} AS family,
        {normalize_text("coalesce(t['email'], t['phone'])")} AS contact
    FROM ({TARGETS})
    WHERE feed = 'coverage'
), found AS (
    SELECT row_id,
        (
            SELECT resource_id FROM stored_resources
            WHERE resource_type = 'Patient' AND tenant = 'broker'
                AND CAST(resource_id AS VARCHAR) = {as_id("pid")}
        ) AS by_id,
        (
            SELECT min(resource_id) FROM people
            WHERE pid IS NULL AND list_contains(givens, given) AND list_contains(families, family)
                AND list_contains(contacts, contact)
        ) AS by_name,
        (
            SELECT min(resource_id) FROM people
            WHERE list_contains(givens, 'broker') AND list_contains(families, 'unmatched patients')
        ) AS placeholder
    FROM sought
)
SELECT row_id,
    coalesce(by_id, by_name, placeholder) AS patient_id,
    CASE WHEN by_id IS NOT NULL THEN 'pid' WHEN by_name IS NOT NULL THEN 'name'
        ELSE 'placeholder' END AS match_method
FROM found"""


def _typed_identifier(suffix: str, value: str | None = None) -> str:
    return f"""struct_pack(
        "use" := NULL::VARCHAR, system := NULL::VARCHAR,
        type_text := t['identifier_type_text{suffix}'],
        value := {value or f"t['identifier_value{suffix}']"})"""


def _source_identifier(suffix: str) -> str:
    return f"""struct_pack(
        "use" := t['identifier_use{suffix}'], system := t['identifier_system{suffix}'],
        type_text := NULL::VARCHAR, value := t['identifier_value{suffix}'])"""


_EXTENSION = """struct_pack(
    url := t['extension_url{name}'], value := t['extension_valueString{name}'])"""
_BIRTH_DATE = as_iso_date("t['extension_valueString1']")

# Coverages for all rows with a valid birth date, including rows with no matched patient.
DATED_COVERAGES = f"""
SELECT row_id,
    'coverage-' || row_id AS id,
    list_select(
        [{", ".join(map(_typed_identifier, ("", "1", "2")))}, {_source_identifier("3")}, {_typed_identifier("4")}],
        CASE WHEN t['type_coding_code'] IS DISTINCT FROM 'MA' THEN [1, 2, 3, 4]
            WHEN t['identifier_value1'] IS NULL THEN [1, 5, 3, 4] ELSE [1, 2, 3, 4, 5] END
    ) AS identifiers,
    CASE WHEN t['status'] IN ('Active', 'Approved') THEN 'active'
        WHEN t['status'] = 'Cancelled' THEN 'cancelled'
        WHEN t['status'] IN ('Draft', 'Pending', 'pending') THEN 'draft'
        WHEN t['status'] IN ('Entered-in-error', 'Declined', 'declined') THEN 'entered-in-error'
        ELSE t['status'] END AS status,
    [
        {format_each(_EXTENSION, [""])},
        struct_pack(url := t['extension_url1'], value := strftime({_BIRTH_DATE}, '%m-%d-%Y')),
        {format_each(_EXTENSION, "234567")}
    ] AS extensions,
    t['type_coding_code'] AS type_coding_code,
    t['type_coding_display'] AS type_coding_display,
    t['period_start'] AS period_start,
    t['period_end'] AS period_end,
    if(t['class_type_text'] IN ('MA', 'MD'), t['cms_plan_id'], t['plan_id']) AS class_value,
    t['class_name'] AS class_name,
    t['class_type_text'] AS class_type_text,
    'Patient/' || patient_id AS beneficiary
FROM ({TARGETS}) JOIN ({MATCH_BROKER_PATIENTS}) USING (row_id)
WHERE {_BIRTH_DATE} IS NOT NULL"""

BROKER_COVERAGE_LOAD = f"FROM ({DATED_COVERAGES}) WHERE beneficiary IS NOT NULL"

BROKER_PLAN_LOAD = f"""
SELECT row_id,
    'insuranceplan-' || row_id AS id,
    [
        {_typed_identifier("", "if(t['type_text'] IN ('MA', 'MD'), t['cms_plan_id'], t['plan_id'])")},
        {_typed_identifier("1")},
        {_source_identifier("2")}
    ] AS identifiers,
    t['type_text'] AS plan_type,
    t['name'] AS name,
    [{format_each(_EXTENSION, [""])}] AS extensions,
    t['period_start'] AS period_start,
    t['plan_identifier_value'] AS plan_identifier
FROM ({TARGETS})
WHERE feed = 'plan'"""

BROKER_OUTCOME_SUMMARY = f"""
WITH judged AS (
    SELECT feed, file_name, count(*) OVER (PARTITION BY feed, file_name) AS file_rows, CASE
        WHEN feed = 'plan' THEN 'ok'
        WHEN feed <> 'coverage' THEN 'unknown_feed'
        WHEN {_BIRTH_DATE} IS NULL THEN 'bad_birth_date'
        WHEN patient_id IS NULL THEN 'no_patient'
        WHEN match_method = 'placeholder' THEN 'placeholder'
        ELSE 'ok' END AS reason
    FROM ({TARGETS}) LEFT JOIN ({MATCH_BROKER_PATIENTS}) USING (row_id)
)
SELECT feed, file_name,
    if(reason IN ('ok', 'placeholder'), 'processed', 'unprocessed') AS outcome,
    reason, count(*) AS row_count, file_rows
FROM judged
GROUP BY ALL"""


_TRANSACTION_ID = (
    "([one.value FOR one IN identifiers IF one.type_text = 'transaction_id'])[-1]"
)
_GIVEN_NAMES = "flatten([one.given FOR one IN person_names])"

COVERAGE_PATIENT_RELINK = f"""
WITH patients AS (
    SELECT resource_id AS patient_id, 'Patient/' || resource_id AS reference,
        tenant = 'DEFAULT'
            AND list_contains([{normalize_text("given")} FOR given IN {_GIVEN_NAMES}], 'broker')
            AND list_contains(
                [{normalize_text("one.family")} FOR one IN person_names], 'unmatched patients'
            ) AS stands_in
    FROM stored_resources
    WHERE resource_type = 'Patient' AND tenant IN ('broker', 'DEFAULT')
), repairs AS (
    SELECT {as_id("transaction_id")} AS number,
        max(row_id) AS source_row_id,
        arg_max(reference, row_id) AS repaired
    FROM broker_rows JOIN ({MATCH_BROKER_PATIENTS}) USING (row_id) JOIN patients USING (patient_id)
    WHERE stands_in IS NOT TRUE
    GROUP BY ALL
), coverages AS (
    SELECT resource_id AS coverage_id, beneficiary, {as_id(_TRANSACTION_ID)} AS number,
        CASE WHEN patient_id IS NULL THEN 'dangling' WHEN stands_in THEN 'placeholder'
            ELSE 'sound' END AS old_link
    FROM stored_resources LEFT JOIN patients ON reference = beneficiary
    WHERE resource_type = 'Coverage' AND tenant = 'broker'
)
SELECT coverage_id, old_link, coalesce(repaired, beneficiary) AS beneficiary, source_row_id
FROM coverages LEFT JOIN repairs ON repairs.number = coverages.number AND old_link <> 'sound'"""
