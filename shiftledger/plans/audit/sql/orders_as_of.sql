WITH entries AS (
    SELECT * FROM change_log WHERE schema_name = 'ops' AND table_name = 'Order'
),
latest AS (
    SELECT *, CASE WHEN try(json_type(new_data)) = 'OBJECT' THEN new_data END AS image
    FROM entries
    WHERE change_at <= TIMESTAMP '2025-07-01'
    QUALIFY change_log_id = max(change_log_id) OVER (PARTITION BY key_value)
)
SELECT key_value, change_log_id,
       TRY_CAST(image ->> 'OrderId' AS BIGINT) AS order_id,
       TRY_CAST(image ->> 'OrderNumber' AS VARCHAR) AS order_number,
       TRY_CAST(image ->> 'ClientCompanyId' AS BIGINT) AS client_company_id,
       TRY_CAST(image ->> 'ClientSiteId' AS BIGINT) AS client_site_id,
       TRY_CAST(image ->> 'JobRoleId' AS BIGINT) AS job_role_id,
       TRY_CAST(image ->> 'OrderStatusId' AS SMALLINT) AS order_status_id,
       TRY_CAST(image ->> 'HeadcountRequested' AS INTEGER) AS headcount_requested,
       TRY_CAST(image ->> 'StartDate' AS DATE) AS start_date,
       TRY_CAST(image ->> 'EndDate' AS DATE) AS end_date,
       TRY_CAST(image ->> 'HourlyRateHuf' AS DECIMAL(12, 2)) AS hourly_rate_huf,
       TRY_CAST(image ->> 'Notes' AS VARCHAR) AS notes
FROM latest
WHERE new_data IS NOT NULL
