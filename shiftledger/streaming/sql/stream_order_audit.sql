WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'amend_order'
),
applied AS (
    SELECT r.*
    FROM requests r JOIN job_order o USING (order_id)
    WHERE (r.status_id NOT BETWEEN 1 AND 4
           OR r.headcount_requested NOT BETWEEN 1 AND 10000
           OR r.end_date < o.start_date
           OR r.hourly_rate_huf < 0 OR r.hourly_rate_huf >= 10000000000
           OR length(r.notes) > 400) IS NOT TRUE
),
-- The stored order comes first, as a change without a request.
changes AS (
    SELECT order_id, request_id, requested_at, requested_by, status_id, headcount_requested,
           end_date, hourly_rate_huf, notes
    FROM applied
    UNION ALL
    SELECT order_id, NULL, NULL, NULL, order_status_id, headcount_requested,
           end_date, hourly_rate_huf, notes
    FROM job_order
),
states AS (
    SELECT order_id, request_id, requested_at, requested_by,
           last_value(status_id IGNORE NULLS) OVER so_far AS status,
           last_value(headcount_requested IGNORE NULLS) OVER so_far AS headcount,
           last_value(end_date IGNORE NULLS) OVER so_far AS last_day,
           last_value(hourly_rate_huf IGNORE NULLS) OVER so_far AS rate,
           last_value(notes IGNORE NULLS) OVER so_far AS note
    FROM changes
    WINDOW so_far AS (PARTITION BY order_id ORDER BY request_id NULLS FIRST)
),
images AS (
    SELECT s.*,
           '{"OrderId":' || order_id || ',"OrderNumber":' || to_json(order_number)
               || ',"ClientCompanyId":' || client_company_id || ',"ClientSiteId":' || client_site_id
               || ',"JobRoleId":' || job_role_id || ',"OrderStatusId":' || status
               || ',"HeadcountRequested":' || headcount
               || ',"StartDate":"' || start_date || '","EndDate":"' || last_day
               || '","HourlyRateHuf":' || rate
               || coalesce(',"Notes":' || to_json(note), '') || '}' AS image
    FROM states s JOIN job_order USING (order_id)
)
SELECT request_id, 'OrderId=' || order_id AS key_value, 'UPDATE' AS action_type,
       requested_at AS change_at, requested_by AS change_by,
       concat_ws(',',
           if(status != lag(status) OVER trail, 'OrderStatusId', NULL),
           if(headcount != lag(headcount) OVER trail, 'HeadcountRequested', NULL),
           if(last_day != lag(last_day) OVER trail, 'EndDate', NULL),
           if(rate != lag(rate) OVER trail, 'HourlyRateHuf', NULL),
           if(note IS DISTINCT FROM lag(note) OVER trail, 'Notes', NULL)
       ) AS changed_fields,
       lag(image) OVER trail AS old_data, image AS new_data
FROM images
WINDOW trail AS (PARTITION BY order_id ORDER BY request_id NULLS FIRST)
QUALIFY request_id IS NOT NULL
