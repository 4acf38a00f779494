WITH entries AS (
    SELECT * FROM change_log WHERE schema_name = 'ops' AND table_name = 'Order'
),
remaining AS (
    SELECT *
    FROM entries
    WINDOW trail AS (PARTITION BY key_value ORDER BY change_log_id)
    QUALIFY row_number() OVER trail = 1 OR new_data IS DISTINCT FROM lag(new_data) OVER trail
),
linked AS (
    SELECT *, lead(change_at) OVER (PARTITION BY key_value ORDER BY change_log_id) AS valid_to,
           CASE WHEN try(json_type(new_data)) = 'OBJECT' THEN new_data END AS image
    FROM remaining
)
SELECT key_value,
       row_number() OVER (PARTITION BY key_value ORDER BY change_log_id)::INTEGER AS version,
       change_log_id, change_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       TRY_CAST(image ->> 'OrderStatusId' AS SMALLINT) AS order_status_id,
       TRY_CAST(image ->> 'HeadcountRequested' AS INTEGER) AS headcount_requested,
       TRY_CAST(image ->> 'HourlyRateHuf' AS DECIMAL(12, 2)) AS hourly_rate_huf
FROM linked
WHERE new_data IS NOT NULL
