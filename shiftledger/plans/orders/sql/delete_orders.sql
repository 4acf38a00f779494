WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'delete_order'
),
counted AS (
    SELECT r.request_id, r.order_id, o.order_id IS NOT NULL AS is_stored,
           r.request_id = min(r.request_id) OVER (PARTITION BY r.order_id) AS is_first,
           (SELECT count(*) FROM job_assignment c WHERE c.order_id = o.order_id) AS assignments,
           (SELECT count(*) FROM timesheet_line c WHERE c.order_id = o.order_id) AS timesheet_lines,
           (SELECT count(*) FROM invoice_line c WHERE c.order_id = o.order_id) AS invoice_lines
    FROM requests r LEFT JOIN job_order o ON o.order_id = r.order_id
)
SELECT request_id, order_id,
       CASE WHEN assignments + timesheet_lines + invoice_lines > 0 THEN 'blocked'
            WHEN is_stored AND is_first THEN 'deleted'
            ELSE 'not_found' END AS verdict,
       assignments, timesheet_lines, invoice_lines
FROM counted
