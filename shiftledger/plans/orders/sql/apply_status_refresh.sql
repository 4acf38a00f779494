WITH staffed AS (
    SELECT o.*,
           (SELECT count(*) FROM job_assignment a
            WHERE a.order_id = o.order_id AND a.assignment_status_id IN (1, 2)) AS assigned_count
    FROM job_order o
)
SELECT order_id, order_number, 'OPEN' AS old_status, 'FILLED' AS new_status,
       TIMESTAMP '2025-12-01 06:00:00' AS changed_at
FROM staffed
WHERE order_status_id = 1 AND assigned_count >= headcount_requested
