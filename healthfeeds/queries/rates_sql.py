"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.rates`."""

from healthfeeds.queries.claims_sql import ALLOWED_AMOUNTS, ALLOWED_BILLING_CODES

IS_VALID_AMOUNT = """isfinite(price.negotiated_rate) AND price.negotiated_rate > 0
    AND price.negotiated_type IN ('negotiated', 'fee schedule')"""
LOWER_MEDIAN = "list_sort(list(amount))[(count(*) + 1) // 2]"

RATES = """
SELECT * EXCLUDE (negotiated_rates),
    unnest(negotiated_rates) AS rate,
    CAST(generate_subscripts(negotiated_rates, 1) - 1 AS INTEGER) AS rate_index
FROM rate_items"""

RATE_PROVIDER_REFERENCES = f"""
SELECT network, file_name, item_id, rate_index,
    unnest(rate.provider_references) AS provider_group_id,
    generate_subscripts(rate.provider_references, 1) AS place
FROM ({RATES})"""

DEFINED_GROUPS = """
SELECT * FROM provider_refs
WHERE provider_group_id IS NOT NULL
QUALIFY ref_id = max(ref_id) OVER (PARTITION BY network, file_name, provider_group_id)"""

NEGOTIATED_RATE_DOCUMENTS = f"""
WITH inlined AS (
    SELECT item_id, rate_index,
        bool_or(ref_id IS NULL) AS unresolved,
        flatten(list(coalesce(provider_groups, []) ORDER BY place)) AS provider_groups
    FROM ({RATE_PROVIDER_REFERENCES}) LEFT JOIN ({DEFINED_GROUPS}) USING (network, file_name, provider_group_id)
    GROUP BY ALL
), newest AS (
    SELECT network, max(file_name) AS file_name FROM rate_items GROUP BY ALL
)
SELECT item_id, rate_index, network, billing_code,
    name AS service_name,
    billing_code_type AS coding_system,
    billing_code_type_version AS coding_system_version,
    negotiation_arrangement AS negotiated_arrangement,
    coalesce(provider_groups, []) AS provider_groups,
    [
        CASE WHEN price IS NOT NULL THEN struct_pack(
            negotiated_rate := price.negotiated_rate,
            negotiated_type := price.negotiated_type,
            billing_class := price.billing_class,
            service_code := price.service_code,
            modifier := if(network = 'west', '', coalesce(price.modifier, 'na'))
        ) END
        FOR price IN coalesce(rate.negotiated_prices, [])
    ] AS negotiated_prices
FROM ({RATES})
JOIN newest USING (network, file_name)
LEFT JOIN inlined USING (item_id, rate_index)
WHERE billing_code IN ({ALLOWED_BILLING_CODES}) AND rate IS NOT NULL AND unresolved IS NOT TRUE"""

REJECTED_RATES = f"""
SELECT item_id, rate_index, network, file_name, billing_code, rate,
    if(rate IS NULL, 'null_rate', 'unknown_reference') AS reason
FROM ({RATES}) rates ANTI JOIN ({NEGOTIATED_RATE_DOCUMENTS}) USING (item_id, rate_index)
WHERE billing_code IN ({ALLOWED_BILLING_CODES})
    AND file_name = (SELECT max(file_name) FROM rate_items WHERE network = rates.network)"""

SEARCH_BULK_LOAD = f"""
SELECT item_id, rate_index,
    'rates_' || network AS index_name,
    CAST(len(provider_groups) + len(negotiated_prices) AS INTEGER) AS nested_objects,
    if(nested_objects > 12, 'failed', 'indexed') AS outcome,
    if(nested_objects > 12, 'too_many_nested', NULL) AS reason
FROM ({NEGOTIATED_RATE_DOCUMENTS})"""

PRICE_FILE_AUDIT = f"""
WITH items AS (
    SELECT network, file_name,
        count(*) AS item_count,
        count(DISTINCT nullif(billing_code, '')) AS code_count,
        sum(len(negotiated_rates)) AS rate_count,
        count(*) FILTER (billing_code IN ({ALLOWED_BILLING_CODES})) AS listed_items,
        sum(len(negotiated_rates)) FILTER (billing_code IN ({ALLOWED_BILLING_CODES})) AS listed_rates
    FROM rate_items
    GROUP BY network, file_name
), definitions AS (
    SELECT network, file_name,
        count(*) AS reference_count,
        count(provider_group_id) - count(DISTINCT provider_group_id) AS overwritten_references
    FROM provider_refs
    GROUP BY ALL
)
SELECT network, file_name, CAST(coalesce(COLUMNS(* EXCLUDE (network, file_name)), 0) AS BIGINT)
FROM items FULL JOIN definitions USING (network, file_name)"""

UNRESOLVED_PROVIDER_REFERENCES = f"""
SELECT network, file_name,
    coalesce(provider_group_id, '') AS provider_group_id,
    count(*) AS mentions,
    count(DISTINCT (item_id, rate_index)) AS rate_count,
    count(DISTINCT item_id) AS item_count,
    min(item_id) AS first_item_id
FROM ({RATE_PROVIDER_REFERENCES}) ANTI JOIN provider_refs USING (network, file_name, provider_group_id)
GROUP BY ALL"""

DOCUMENT_AMOUNTS = f"""
SELECT item_id, rate_index, network, billing_code,
    unnest([price.negotiated_rate FOR price IN negotiated_prices IF {IS_VALID_AMOUNT}]) AS amount
FROM ({NEGOTIATED_RATE_DOCUMENTS})"""

DOCUMENT_PROVIDERS = f"""
SELECT DISTINCT * FROM (
    SELECT item_id, rate_index, unnest(flatten([entry.npi FOR entry IN provider_groups])) AS npi
    FROM ({NEGOTIATED_RATE_DOCUMENTS})
)
WHERE npi <> ''"""

PROVIDER_PRICE_LOOKUP = f"""
SELECT network, billing_code, npi,
    min(amount) AS min_rate,
    max(amount) AS max_rate,
    count(DISTINCT (item_id, rate_index)) AS document_count
FROM ({DOCUMENT_AMOUNTS}) JOIN ({DOCUMENT_PROVIDERS}) USING (item_id, rate_index)
GROUP BY ALL"""

ALLOWED_VERSUS_NEGOTIATED = f"""
SELECT network, billing_code,
    count(*) AS pair_count,
    count(DISTINCT npi) AS provider_count,
    count(*) FILTER (amount < min_rate) AS below_count,
    count(*) FILTER (amount BETWEEN min_rate AND max_rate) AS within_count,
    count(*) FILTER (amount > max_rate) AS above_count,
    avg(amount / max_rate) AS mean_ratio
FROM (SELECT *, CAST(allowed_amount AS DOUBLE) AS amount FROM ({ALLOWED_AMOUNTS}))
JOIN ({PROVIDER_PRICE_LOOKUP}) USING (billing_code, npi)
GROUP BY ALL"""

NEGOTIATED_RATE_CHANGES = f"""
WITH files AS (
    SELECT DISTINCT network, file_name,
        dense_rank() OVER (PARTITION BY network ORDER BY file_name DESC) AS age
    FROM rate_items
), amounts AS (
    SELECT network, billing_code, age,
        unnest([price.negotiated_rate FOR price IN rate.negotiated_prices IF {IS_VALID_AMOUNT}]) AS amount
    FROM ({RATES}) JOIN files USING (network, file_name)
    WHERE billing_code <> ''
), medians AS (
    SELECT network, billing_code, age, count(*) AS prices, {LOWER_MEDIAN} AS middle
    FROM amounts
    GROUP BY ALL
)
SELECT network, billing_code,
    coalesce(earlier.prices, 0) AS old_prices,
    coalesce(later.prices, 0) AS new_prices,
    earlier.middle AS old_median,
    later.middle AS new_median,
    CASE WHEN old_prices = 0 THEN 'added' WHEN new_prices = 0 THEN 'removed'
        WHEN new_median > old_median THEN 'up' WHEN new_median < old_median THEN 'down'
        ELSE 'same' END AS movement
FROM (FROM medians WHERE age = 2) earlier
FULL JOIN (FROM medians WHERE age = 1) later USING (network, billing_code)"""
