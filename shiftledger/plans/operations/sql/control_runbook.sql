WITH summed AS (
    SELECT invoice_id, invoice_number, total_net_huf, count(invoice_line_id) AS line_count,
           coalesce(sum(round(quantity::DECIMAL(20, 2) * unit_price_huf, 2)), 0) AS net
    FROM invoice LEFT JOIN invoice_line USING (invoice_id)
    GROUP BY ALL
),
staffed AS (
    SELECT o.*,
           (SELECT count(*) FROM job_assignment a
            WHERE a.order_id = o.order_id AND a.assignment_status_id IN (1, 2)) AS assigned_count
    FROM job_order o
),
live AS (
    SELECT * FROM job_assignment WHERE assignment_status_id IN (1, 2)
),
open_orders AS (
    SELECT assigned_count >= headcount_requested AS is_full FROM staffed WHERE order_status_id = 1
)
SELECT 'unlinked_lines' AS control, count(*) AS examined,
       count(*) FILTER (order_id IS NULL OR assignment_id IS NULL) AS found
FROM timesheet_line JOIN timesheet USING (timesheet_id)
UNION ALL SELECT 'invoice_totals', count(*), count(*) FILTER (net != total_net_huf) FROM summed
UNION ALL
SELECT 'overlaps', (SELECT count(*) FROM live), count(DISTINCT x.assignment_id)
FROM live x JOIN live y USING (employee_id)
WHERE x.assignment_id != y.assignment_id
  AND x.start_date <= y.end_date AND y.start_date <= x.end_date
UNION ALL SELECT 'fillable_before', count(*), count(*) FILTER (is_full) FROM open_orders
UNION ALL SELECT 'refresh_audited', count(*), count(*) FROM open_orders WHERE is_full
UNION ALL SELECT 'fillable_after', count(*), 0 FROM open_orders WHERE NOT is_full
