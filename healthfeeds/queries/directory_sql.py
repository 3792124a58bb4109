"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.directory`."""

from healthfeeds.queries.forms_sql import as_id, normalize_text, trim_to_null, values_of
from healthfeeds.queries.rates_sql import DEFINED_GROUPS

OFFICES = f"""
SELECT *,
    {as_id("prov_npi")} AS npi,
    replace(replace(replace(serv_name, '&', 'and'), '+', 'plus'), ',', ' ') AS cleaned_name,
    lower(serv_addr_line_1) AS address,
    appt_phone_area_cd || ' ' || appt_phone_no AS phone
FROM (
    SELECT row_id, file_name, {trim_to_null("COLUMNS(* EXCLUDE (row_id, file_name))")} FROM roster_rows
)"""

LATEST_OFFICES = (
    f"FROM ({OFFICES}) WHERE file_name = (SELECT max(file_name) FROM roster_rows)"
)

RESOURCES = f"""
SELECT *,
    {values_of("identifiers")} AS identifier_values,
    {values_of("telecoms")} AS telecom_values,
    list_contains(identifier_values, 'west') AS tagged,
    list_distinct(CASE resource_type
        WHEN 'Practitioner' THEN [{as_id("entry.value")} FOR entry IN identifiers]
        WHEN 'Organization' THEN [nullif(name, '')]
        WHEN 'Location' THEN [{normalize_text("address.line")}] END) AS match_keys
FROM stored_resources
WHERE tenant = 'directory'"""


def _merge_ctes(resource_type: str, merge_key: str) -> str:
    """Return the common table expressions (CTEs) shared by the merge queries."""
    return f"""
incoming AS (
    SELECT *, {merge_key} AS match_key FROM ({LATEST_OFFICES})
    WHERE {merge_key} IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY {merge_key})
), existing AS (
    FROM ({RESOURCES}) WHERE resource_type = '{resource_type}'
), matches AS (
    SELECT *, count(*) FILTER (tagged) OVER (PARTITION BY match_key) AS tagged_matches
    FROM incoming
    JOIN (SELECT resource_id, tagged, unnest(match_keys) AS match_key FROM existing)
        USING (match_key)
), inserts AS (
    FROM incoming ANTI JOIN matches USING (match_key)
), marked AS (
    SELECT *,
        resource_id IN (
            SELECT min(resource_id) FROM matches WHERE tagged_matches = 0 GROUP BY match_key
        ) AS gets_tag
    FROM existing
)"""


_TAGGED_VALUES = "identifier_values || if(gets_tag, ['west'], []) AS identifier_values"

DIRECTORY_PRACTITIONER_SYNC = f"""
WITH {_merge_ctes("Practitioner", "npi")}, backfills AS (
    SELECT resource_id, arg_min(prov_first_name, row_id) AS new_given
    FROM matches JOIN existing USING (resource_id, tagged)
    WHERE tagged AND tagged_matches = 1 AND prov_first_name IS NOT NULL
        AND person_names[1] IS NOT NULL AND coalesce(len(person_names[1].given), 0) = 0
    GROUP BY ALL
)
SELECT 'stored' AS origin, resource_id AS origin_id,
    CASE WHEN gets_tag THEN 'tag' WHEN new_given IS NOT NULL THEN 'backfill'
        ELSE 'keep' END AS action,
    {_TAGGED_VALUES},
    person_names[1].family AS family,
    coalesce(new_given, person_names[1].given[1]) AS given
FROM marked LEFT JOIN backfills USING (resource_id)
UNION ALL
SELECT 'roster', row_id, 'insert', [npi, 'roster', 'west'], prov_last_name, prov_first_name
FROM inserts"""

DIRECTORY_ORGANIZATION_SYNC = f"""
WITH {_merge_ctes("Organization", "cleaned_name")}
SELECT 'stored' AS origin, resource_id AS origin_id, if(gets_tag, 'tag', 'keep') AS action,
    name, active, {_TAGGED_VALUES}
FROM marked
UNION ALL
SELECT 'roster', row_id, 'insert', cleaned_name, true, ['roster', 'west'] FROM inserts"""

DIRECTORY_LOCATION_SYNC = f"""
WITH {_merge_ctes("Location", "address")}, surplus AS (
    SELECT resource_id FROM matches
    WHERE tagged
    QUALIFY resource_id > min(resource_id) OVER (PARTITION BY match_key)
)
SELECT 'stored' AS origin, resource_id AS origin_id,
    CASE WHEN gets_tag THEN 'tag' WHEN resource_id IN (FROM surplus) THEN 'delete'
        ELSE 'keep' END AS action,
    address.line, address.city, address.state, address.postal_code,
    {_TAGGED_VALUES}, telecom_values
FROM marked
UNION ALL
SELECT 'roster', row_id, 'insert', serv_addr_line_1, serv_city, serv_state, serv_zip_cd,
    ['roster', 'west'], if(phone IS NULL, [], [phone])
FROM inserts"""


def _with_new_phones(locations_sql: str) -> str:
    """Return SQL that adds ``new_phones`` to a query shaped like `DIRECTORY_LOCATION_SYNC`."""
    return f"""
WITH locations AS MATERIALIZED ({locations_sql}), targets AS (
    SELECT *, {normalize_text("line")} AS address FROM locations
    WHERE list_contains(identifier_values, 'west')
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY origin_id) = 1
), phones AS (
    SELECT address, phone, min(row_id) AS row_id FROM ({LATEST_OFFICES}) GROUP BY ALL
), unseen AS (
    SELECT origin, origin_id, list(phone ORDER BY row_id) AS phones
    FROM targets JOIN phones USING (address)
    WHERE phone IS NOT NULL AND NOT list_contains(telecom_values, phone)
    GROUP BY ALL
)
SELECT *, coalesce(phones, []) AS new_phones
FROM locations LEFT JOIN unseen USING (origin, origin_id)"""


_STORED_LOCATIONS = f"""
SELECT 'stored' AS origin, resource_id AS origin_id, address.line, identifier_values, telecom_values
FROM ({RESOURCES})
WHERE resource_type = 'Location'"""

DIRECTORY_PHONE_MERGE = f"""
SELECT origin_id AS resource_id,
    telecom_values || new_phones AS telecom_values,
    CAST(len(new_phones) AS INTEGER) AS added
FROM ({_with_new_phones(_STORED_LOCATIONS)})"""

DIRECTORY_PHONE_ADDITIONS = f"""
SELECT origin_id AS resource_id, unnest(new_phones) AS phone
FROM ({_with_new_phones(_STORED_LOCATIONS)})"""

DIRECTORY_FULL_SYNC = f"""
SELECT merged.resource_type, origin, origin_id, action, merged.identifier_values,
    coalesce(telecom_values, []) AS telecom_values, 0 AS phones_added
FROM (
    SELECT 'Practitioner' AS resource_type, * FROM ({DIRECTORY_PRACTITIONER_SYNC})
    UNION ALL BY NAME
    SELECT 'Organization' AS resource_type, * FROM ({DIRECTORY_ORGANIZATION_SYNC})
) merged LEFT JOIN ({RESOURCES}) ON resource_id = if(origin = 'stored', origin_id, NULL)
UNION ALL
SELECT 'Location', origin, origin_id, action, identifier_values,
    telecom_values || new_phones, CAST(len(new_phones) AS INTEGER)
FROM ({_with_new_phones(f"FROM ({DIRECTORY_LOCATION_SYNC}) WHERE action <> 'delete'")})"""

RESOURCE_STORE_DELIVERY = f"""
SELECT origin, origin_id,
    CASE action WHEN 'insert' THEN 'create' WHEN 'tag' THEN 'update' ELSE 'delete' END AS method,
    if(action = 'delete' OR (city <> '' AND postal_code <> ''), 'ok', 'failed') AS outcome,
    if(outcome = 'ok', if(action = 'insert', 'location-', '') || origin_id, NULL) AS reply_id
FROM ({DIRECTORY_LOCATION_SYNC})
WHERE action <> 'keep'"""

ROSTER_DEDUPE_AUDIT = f"""
WITH offices AS ({OFFICES}), keyed AS (
    SELECT file_name, 'practitioner' AS stage, [npi] AS parts FROM offices
    UNION ALL SELECT file_name, 'organization', [cleaned_name] FROM offices
    UNION ALL SELECT file_name, 'location', [address] FROM offices
    UNION ALL SELECT file_name, 'phone', [address, phone] FROM offices
), sized AS (
    SELECT file_name, stage, if(list_count(parts) = len(parts), parts, NULL) AS key, count(*) AS n
    FROM keyed
    GROUP BY ALL
)
SELECT file_name, stage,
    CAST(sum(n) AS BIGINT) AS rows_before,
    count(*) AS rows_after,
    coalesce(max(n) FILTER (key IS NULL), 0) AS null_key_rows,
    coalesce(max(n) FILTER (key IS NOT NULL), 0) AS largest_group
FROM sized
GROUP BY ALL"""

ROSTER_CHANGES = f"""
WITH offices AS (
    SELECT age, npi, address, min(row_id) AS row_id
    FROM (SELECT *, dense_rank() OVER (ORDER BY file_name DESC) AS age FROM ({OFFICES}))
    WHERE age <= 2 AND npi IS NOT NULL AND address IS NOT NULL
    GROUP BY ALL
)
SELECT npi, address,
    if(age = 1, 'added', 'dropped') AS movement,
    count(DISTINCT age) OVER (PARTITION BY npi) = 1 AS whole_provider,
    row_id
FROM offices
QUALIFY count(*) OVER (PARTITION BY npi, address) = 1"""

DUPLICATE_TAGGED_RESOURCES = f"""
SELECT resource_type, match_key,
    count(*) AS resource_count,
    list(resource_id ORDER BY resource_id) AS resource_ids
FROM (SELECT *, unnest(match_keys) AS match_key FROM ({RESOURCES}) WHERE tagged)
GROUP BY ALL
HAVING count(*) > 1"""

DUPLICATE_TAGGED_HOLDERS = f"""
SELECT resource_type, match_key, unnest(resource_ids) AS resource_id, resource_count
FROM ({DUPLICATE_TAGGED_RESOURCES})"""

DIRECTORY_GAPS = f"""
WITH newest AS (
    SELECT network, max(file_name) AS file_name FROM provider_refs GROUP BY ALL
), priced AS (
    SELECT network, {as_id("written")} AS npi, count(DISTINCT provider_group_id) AS group_count
    FROM (
        SELECT *, unnest(flatten([entry.npi FOR entry IN provider_groups])) AS written
        FROM ({DEFINED_GROUPS}) JOIN newest USING (network, file_name)
    )
    GROUP BY ALL
), practitioners AS (
    SELECT unnest(match_keys) AS npi, identifier_values
    FROM ({RESOURCES})
    WHERE resource_type = 'Practitioner'
), claims AS (
    SELECT {as_id("prv_npi")} AS npi, count(*) AS lines FROM claim_lines GROUP BY ALL
)
SELECT network, npi,
    if(count(identifier_values) = 0, 'absent', 'untagged') AS gap,
    group_count,
    coalesce(lines, 0) AS claim_count
FROM priced LEFT JOIN practitioners USING (npi) LEFT JOIN claims USING (npi)
WHERE npi IS NOT NULL
GROUP BY network, npi, group_count, lines
HAVING count(*) FILTER (list_contains(identifier_values, network)) = 0"""
