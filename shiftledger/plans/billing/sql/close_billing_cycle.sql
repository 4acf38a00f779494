WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'book_hours'
),
linked AS (
    SELECT r.* REPLACE (coalesce(r.order_id, a.order_id) AS order_id)
    FROM requests r LEFT JOIN job_assignment a ON a.assignment_id = r.assignment_id
),
decided AS (
    SELECT *,
           CASE WHEN timesheet_id IS NULL OR work_date IS NULL OR hours IS NULL
                  OR pay_type_id IS NULL THEN 'missing_value'
                WHEN hours <= 0 OR hours > 24 THEN 'bad_value'
                WHEN timesheet_id NOT IN (SELECT timesheet_id FROM timesheet)
                  OR pay_type_id NOT BETWEEN 1 AND 4
                  OR order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM job_order)
                  OR assignment_id IS NOT NULL
                     AND assignment_id NOT IN (SELECT assignment_id FROM job_assignment)
                    THEN 'unknown_reference'
                ELSE 'accepted' END AS verdict
    FROM linked
),
all_lines AS (
    SELECT timesheet_id, work_date, hours, pay_type_id, order_id, 0 AS is_new FROM timesheet_line
    UNION ALL
    SELECT timesheet_id, work_date, hours, pay_type_id, order_id, 1
    FROM decided
    WHERE verdict = 'accepted'
),
worked AS (
    SELECT client_company_id, hourly_rate_huf AS price, sum(is_new) AS new_bookings,
           sum(hours * [1, 1.25, 1.5, 2][pay_type_id]) AS weighted, round(weighted, 2) AS quantity
    FROM all_lines JOIN timesheet USING (timesheet_id) JOIN job_order USING (order_id)
    WHERE pay_type_id BETWEEN 1 AND 4 AND work_date BETWEEN DATE '2025-11-03' AND DATE '2025-11-30'
    GROUP BY order_id, client_company_id, hourly_rate_huf
    HAVING weighted > 0
),
billed AS (
    SELECT client_company_id, count(price) AS line_count,
           coalesce(sum(new_bookings), 0)::BIGINT AS new_bookings,
           coalesce(sum(quantity), 0)::DECIMAL(22, 2) AS quantity,
           TRY_CAST(coalesce(sum(round(quantity * price, 2)), 0) AS DECIMAL(14, 2)) AS total_net_huf
    FROM client_company LEFT JOIN worked w USING (client_company_id)
    GROUP BY client_company_id
    HAVING bool_or(w.quantity = 0 OR w.quantity >= 10000000000 OR price < 0) IS NOT TRUE
       AND total_net_huf IS NOT NULL
)
SELECT client_company_id, if(line_count IS NULL, 'rejected', 'billed') AS verdict,
       line_count, new_bookings, quantity, total_net_huf
FROM client_company LEFT JOIN billed USING (client_company_id)
