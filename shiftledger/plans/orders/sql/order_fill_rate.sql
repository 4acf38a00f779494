WITH staffed AS (
    SELECT o.*,
           (SELECT count(*) FROM job_assignment a
            WHERE a.order_id = o.order_id AND a.assignment_status_id IN (1, 2)) AS assigned_count
    FROM job_order o
)
SELECT order_id, order_number, c.name AS client_company, headcount_requested, assigned_count,
       TRY_CAST(coalesce(sign(headcount_requested) * 0.01
               * ((20000 * assigned_count + abs(headcount_requested::BIGINT))
                  // nullif(2 * abs(headcount_requested::BIGINT), 0)), 0) AS DECIMAL(6, 2))
           AS fill_rate
FROM staffed JOIN client_company c USING (client_company_id)
