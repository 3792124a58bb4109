"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.store`."""

from healthfeeds.queries.forms_sql import as_iso_date

MEMBER_REGISTRY_APPEND = f"""
SELECT resource_id AS patient_id, tenant,
    (
        SELECT min(record_id) FROM load_control WHERE kind = 'affiliate' AND tenant_name = tenant
    ) AS affiliate_id,
    person_names[1].given[1] AS first_name,
    person_names[1].family AS last_name,
    ([entry.value FOR entry IN telecoms IF entry.system = 'email'])[-1] AS email,
    ([entry.value FOR entry IN telecoms IF entry.system = 'phone'])[-1] AS phone,
    {as_iso_date("birth_date")} AS birth_date,
    DATE '2024-06-30' AS created_on,
    DATE '2024-06-30' AS updated_on
FROM stored_resources
WHERE resource_type = 'Patient'"""
