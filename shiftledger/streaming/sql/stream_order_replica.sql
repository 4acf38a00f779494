WITH entries AS (
    SELECT * FROM change_log WHERE schema_name = 'ops' AND table_name = 'Order'
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY key_value) AS entry_count,
           CASE WHEN try(json_type(new_data)) = 'OBJECT' THEN new_data END AS image
    FROM entries
    QUALIFY change_log_id = max(change_log_id) OVER (PARTITION BY key_value)
)
SELECT key_value, entry_count AS entries, change_log_id AS last_change_id,
       new_data IS NULL AS is_deleted,
       TRY_CAST(image ->> 'OrderStatusId' AS SMALLINT) AS order_status_id,
       TRY_CAST(image ->> 'HeadcountRequested' AS INTEGER) AS headcount_requested,
       TRY_CAST(image ->> 'EndDate' AS DATE) AS end_date,
       TRY_CAST(image ->> 'HourlyRateHuf' AS DECIMAL(12, 2)) AS hourly_rate_huf
FROM latest
