SELECT row_number() OVER (ORDER BY modified_at DESC, order_id)::INTEGER AS position,
       order_id, order_number,
       ['OPEN', 'FILLED', 'CLOSED', 'CANCELLED'][order_status_id] AS order_status,
       headcount_requested, c.name AS client_company, modified_at
FROM job_order JOIN client_company c USING (client_company_id)
WHERE order_status_id BETWEEN 1 AND 4
QUALIFY position <= 10
