WITH entries AS (
    SELECT * FROM change_log WHERE schema_name = 'ops' AND table_name = 'Order'
),
images AS (
    SELECT change_log_id, unnest([false, true]) AS is_new, unnest([old_data, new_data]) AS image
    FROM entries
    WHERE action_type = 'UPDATE'
      AND try(json_type(old_data)) = 'OBJECT' AND try(json_type(new_data)) = 'OBJECT'
),
fields AS (
    SELECT change_log_id, is_new, unnest(map_entries(MAP {
        'OrderId': TRY_CAST(image ->> 'OrderId' AS BIGINT)::VARCHAR,
        'OrderNumber': TRY_CAST(image ->> 'OrderNumber' AS VARCHAR)::VARCHAR,
        'ClientCompanyId': TRY_CAST(image ->> 'ClientCompanyId' AS BIGINT)::VARCHAR,
        'ClientSiteId': TRY_CAST(image ->> 'ClientSiteId' AS BIGINT)::VARCHAR,
        'JobRoleId': TRY_CAST(image ->> 'JobRoleId' AS BIGINT)::VARCHAR,
        'OrderStatusId': TRY_CAST(image ->> 'OrderStatusId' AS SMALLINT)::VARCHAR,
        'HeadcountRequested': TRY_CAST(image ->> 'HeadcountRequested' AS INTEGER)::VARCHAR,
        'StartDate': TRY_CAST(image ->> 'StartDate' AS DATE)::VARCHAR,
        'EndDate': TRY_CAST(image ->> 'EndDate' AS DATE)::VARCHAR,
        'HourlyRateHuf': TRY_CAST(image ->> 'HourlyRateHuf' AS DECIMAL(12, 2))::VARCHAR,
        'Notes': TRY_CAST(image ->> 'Notes' AS VARCHAR)::VARCHAR
    })) AS field
    FROM images
)
SELECT change_log_id, field.key AS field_name, key_value, change_at, change_by,
       max(field.value) FILTER (NOT is_new) AS old_value,
       max(field.value) FILTER (is_new) AS new_value
FROM fields JOIN entries USING (change_log_id)
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
