"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.control`."""

PARTNER_ONBOARDING_MANIFEST = """
WITH feeds AS (
    SELECT *, row_number() OVER (ORDER BY resource_sequence NULLS LAST, record_id) AS place
    FROM load_control
    WHERE kind = 'resource' AND resource IS NOT NULL
), flagged AS (
    SELECT *, place = max(place) OVER (PARTITION BY batch_id, resource) AS is_last FROM feeds
), listed AS (
    SELECT batch_id,
        first(schedule_type ORDER BY place) AS schedule,
        list(resource ORDER BY place) AS resources,
        list(
            struct_pack(resource, file_type, start_date, schedule_time, frequency) ORDER BY resource
        ) FILTER (is_last) AS settings
    FROM flagged
    GROUP BY batch_id
)
SELECT batch.record_id AS batch_id, batch.organization_id, batch.affiliate_id, batch.lob_id,
    batch.organization_name, batch.affiliate_name, batch.lob_name, affiliate.tenant_name,
    batch.start_date AS batch_start_date,
    batch.schedule_time AS batch_schedule_time,
    CASE schedule WHEN 'file sensed' THEN 'filesensed' WHEN 'time based' THEN 'time-based'
        ELSE schedule END AS schedule_type,
    resources, settings
FROM load_control batch
JOIN load_control affiliate ON affiliate.record_id = batch.affiliate_id
JOIN listed ON listed.batch_id = batch.record_id
WHERE batch.kind = 'batch' AND affiliate.kind = 'affiliate'"""

PARTNER_ONBOARDING_FEEDS = f"""
SELECT batch_id, resource_sequence, record_id, resource,
    file_type, start_date, schedule_time, frequency
FROM load_control
WHERE kind = 'resource' AND resource IS NOT NULL
    AND batch_id IN (SELECT batch_id FROM ({PARTNER_ONBOARDING_MANIFEST}))"""

LOAD_BATCH_STATUS_UPDATE = """
SELECT *, status IS DISTINCT FROM old_status AS changed
FROM (
    SELECT batch.record_id AS batch_id, batch.status AS old_status, CASE
        WHEN count(feed.record_id) = 0 THEN batch.status
        WHEN count(feed.last_run) < count(*) THEN 'pending'
        ELSE 'completed' END AS status
    FROM load_control batch
    LEFT JOIN load_control feed ON feed.kind = 'resource' AND feed.batch_id = batch.record_id
        AND feed.organization_id = batch.organization_id
        AND feed.affiliate_id = batch.affiliate_id AND feed.lob_id = batch.lob_id
    WHERE batch.kind = 'batch'
    GROUP BY batch.record_id, batch.status
)"""
