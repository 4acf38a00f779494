SELECT row_number() OVER (ORDER BY start_date, order_id) AS position,
       order_id, order_number, c.name AS client_company, start_date, end_date, headcount_requested,
       0::BIGINT AS assigned_count
FROM job_order JOIN client_company c USING (client_company_id)
WHERE order_id NOT IN (SELECT order_id FROM job_assignment WHERE assignment_status_id IN (1, 2))
