WITH calls AS MATERIALIZED (
    FROM (SELECT *, 0 AS feed FROM write_request UNION ALL BY NAME SELECT *, 1 AS feed FROM followup_request)
    WHERE kind IN ('create_order', 'amend_order', 'delete_order')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feed) = 1
),
highest AS (
    SELECT coalesce(max(order_id), 0) AS id,
           coalesce(max(('0x0' || regexp_extract(order_number, '-([0-9A-Fa-f]{1,15}) *$', 1))::BIGINT), 0)
               AS serial
    FROM job_order
),
orders AS MATERIALIZED (
    SELECT request_id AS created_by, requested_at, requested_by,
           (SELECT id FROM highest) + row_number() OVER in_turn AS order_id,
           printf('ORD-%s-%06X', strftime(requested_at, '%Y%m%d'),
                  (SELECT serial FROM highest) + row_number() OVER in_turn) AS order_number,
           client_company_id, client_site_id, job_role_id, 1::SMALLINT AS order_status_id,
           headcount_requested, start_date, end_date, hourly_rate_huf, notes
    FROM calls
    WHERE kind = 'create_order' AND client_company_ref IS NULL
      AND client_company_id IN (SELECT client_company_id FROM client_company)
      AND client_site_id IN (SELECT client_site_id FROM client_site)
      AND job_role_id BETWEEN 1 AND 6 AND headcount_requested BETWEEN 1 AND 10000
      AND start_date <= end_date AND hourly_rate_huf >= 0 AND hourly_rate_huf < 10000000000
      AND coalesce(length(notes), 0) <= 400
    WINDOW in_turn AS (ORDER BY request_id)
    UNION ALL BY NAME
    FROM job_order
),
-- The amendments and deletions whose order has been created by their turn.
named AS (
    SELECT c.* REPLACE (o.order_id AS order_id, o.start_date AS start_date)
    FROM calls c
    LEFT JOIN orders referred ON referred.created_by = c.order_ref
    JOIN orders o ON o.order_id = if(c.order_ref IS NULL, c.order_id, referred.order_id)
    WHERE kind <> 'create_order' AND coalesce(o.created_by < c.request_id, true)
),
deletions AS (
    SELECT order_id, request_id, requested_at, requested_by, 'DELETE' AS action_type
    FROM named
    ANTI JOIN job_assignment USING (order_id)
    ANTI JOIN timesheet_line USING (order_id)
    ANTI JOIN invoice_line USING (order_id)
    WHERE kind = 'delete_order'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY request_id) = 1
),
-- A stored order comes first, as a change without a request.
changes AS (
    SELECT order_id, created_by AS request_id, requested_at, requested_by, 'INSERT' AS action_type,
           order_status_id AS status_id, headcount_requested, end_date, hourly_rate_huf, notes
    FROM orders
    UNION ALL
    SELECT order_id, n.request_id, n.requested_at, n.requested_by, 'UPDATE',
           status_id, headcount_requested, end_date, hourly_rate_huf, notes
    FROM named n LEFT JOIN deletions d USING (order_id)
    WHERE kind = 'amend_order'
      AND (d.request_id < n.request_id OR status_id NOT BETWEEN 1 AND 4
           OR headcount_requested NOT BETWEEN 1 AND 10000 OR end_date < start_date
           OR hourly_rate_huf < 0 OR hourly_rate_huf >= 10000000000 OR length(notes) > 400) IS NOT TRUE
    UNION ALL BY NAME
    FROM deletions
),
states AS (
    SELECT order_id, request_id, requested_at AS change_at, requested_by AS change_by, action_type,
           last_value(status_id IGNORE NULLS) OVER so_far AS status,
           last_value(headcount_requested IGNORE NULLS) OVER so_far AS headcount,
           last_value(end_date IGNORE NULLS) OVER so_far AS last_day,
           (last_value(hourly_rate_huf IGNORE NULLS) OVER so_far)::DECIMAL(12,2) AS rate,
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
    FROM states s JOIN orders USING (order_id)
)
SELECT request_id,
       (SELECT coalesce(max(change_log_id), 0) FROM change_log)
           + row_number() OVER (ORDER BY request_id NULLS LAST) AS change_log_id,
       action_type, 'OrderId=' || order_id AS key_value, change_at, change_by,
       status AS order_status_id, headcount AS headcount_requested, last_day AS end_date,
       rate AS hourly_rate_huf, note AS notes,
       lag(image) OVER (PARTITION BY order_id ORDER BY request_id NULLS FIRST) AS old_data,
       if(action_type = 'DELETE', NULL, image) AS new_data
FROM images
QUALIFY request_id IS NOT NULL
