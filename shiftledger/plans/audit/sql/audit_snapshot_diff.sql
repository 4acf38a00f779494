WITH entries AS (
    SELECT * FROM change_log WHERE schema_name = 'ops' AND table_name = 'Order'
),
audited AS MATERIALIZED (
    SELECT key_value, new_data AS image
    FROM entries
    QUALIFY change_log_id = max(change_log_id) OVER (PARTITION BY key_value)
        AND try(json_type(new_data)) = 'OBJECT'
),
compared AS (
    SELECT *, concat_ws(',',
        if(TRY_CAST(image ->> 'OrderId' AS BIGINT) IS DISTINCT FROM order_id,
           'OrderId', NULL),
        if(TRY_CAST(image ->> 'OrderNumber' AS VARCHAR) IS DISTINCT FROM order_number,
           'OrderNumber', NULL),
        if(TRY_CAST(image ->> 'ClientCompanyId' AS BIGINT) IS DISTINCT FROM client_company_id,
           'ClientCompanyId', NULL),
        if(TRY_CAST(image ->> 'ClientSiteId' AS BIGINT) IS DISTINCT FROM client_site_id,
           'ClientSiteId', NULL),
        if(TRY_CAST(image ->> 'JobRoleId' AS BIGINT) IS DISTINCT FROM job_role_id,
           'JobRoleId', NULL),
        if(TRY_CAST(image ->> 'OrderStatusId' AS SMALLINT) IS DISTINCT FROM order_status_id,
           'OrderStatusId', NULL),
        if(TRY_CAST(image ->> 'HeadcountRequested' AS INTEGER) IS DISTINCT FROM headcount_requested,
           'HeadcountRequested', NULL),
        if(TRY_CAST(image ->> 'StartDate' AS DATE) IS DISTINCT FROM start_date,
           'StartDate', NULL),
        if(TRY_CAST(image ->> 'EndDate' AS DATE) IS DISTINCT FROM end_date,
           'EndDate', NULL),
        if(TRY_CAST(image ->> 'HourlyRateHuf' AS DECIMAL(12, 2)) IS DISTINCT FROM hourly_rate_huf,
           'HourlyRateHuf', NULL),
        if(TRY_CAST(image ->> 'Notes' AS VARCHAR) IS DISTINCT FROM notes,
           'Notes', NULL)
    ) AS differing
    FROM audited
    FULL JOIN (SELECT *, 'OrderId=' || order_id AS key_value FROM job_order) USING (key_value)
)
SELECT key_value,
       CASE WHEN image IS NULL THEN 'INSERT' WHEN order_id IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS action_type,
       if(action_type = 'UPDATE', differing, NULL) AS changed_fields,
       image AS old_data,
       '{"OrderId":' || order_id || ',"OrderNumber":' || to_json(order_number)
           || ',"ClientCompanyId":' || client_company_id || ',"ClientSiteId":' || client_site_id
           || ',"JobRoleId":' || job_role_id || ',"OrderStatusId":' || order_status_id
           || ',"HeadcountRequested":' || headcount_requested
           || ',"StartDate":"' || start_date || '","EndDate":"' || end_date
           || '","HourlyRateHuf":' || hourly_rate_huf
           || coalesce(',"Notes":' || to_json(notes), '') || '}' AS new_data
FROM compared
WHERE action_type != 'UPDATE' OR differing != ''
