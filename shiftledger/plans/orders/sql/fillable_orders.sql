WITH staffed AS (
    SELECT o.*,
           (SELECT count(*) FROM job_assignment a
            WHERE a.order_id = o.order_id AND a.assignment_status_id IN (1, 2)) AS assigned_count
    FROM job_order o
)
SELECT order_id, order_number, c.name AS client_company, headcount_requested, assigned_count,
       1 AS can_be_filled
FROM staffed JOIN client_company c USING (client_company_id)
WHERE order_status_id = 1 AND assigned_count >= headcount_requested
