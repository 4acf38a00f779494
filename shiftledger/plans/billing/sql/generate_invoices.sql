WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'bill_client'
),
counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
),
lines AS (
    SELECT r.request_id, o.hourly_rate_huf AS price, round(sum(l.weighted), 2) AS quantity
    FROM requests r
    JOIN job_order o ON o.client_company_id = r.client_company_id
    JOIN counted l ON l.order_id = o.order_id AND l.work_date BETWEEN r.start_date AND r.end_date
    GROUP BY r.request_id, o.order_id, o.hourly_rate_huf
    HAVING sum(l.weighted) > 0
),
totals AS (
    SELECT request_id, count(*) AS line_count, sum(round(quantity * price, 2)) AS total,
           bool_or(quantity = 0 OR quantity >= 10000000000 OR price < 0) AS has_bad_line
    FROM lines
    GROUP BY request_id
),
decided AS (
    SELECT *, coalesce(issue_date, requested_at::DATE) AS issued, coalesce(due_days, 15) AS term,
           CASE WHEN client_company_id IS NULL OR start_date IS NULL OR end_date IS NULL
                    THEN 'missing_value'
                WHEN client_company_id NOT IN (SELECT client_company_id FROM client_company)
                    THEN 'unknown_reference'
                WHEN start_date > end_date OR term < 0 OR term > DATE '9999-12-31' - issued
                  OR has_bad_line OR total >= 1000000000000 THEN 'bad_value'
                ELSE 'accepted' END AS verdict
    FROM requests LEFT JOIN totals USING (request_id)
),
accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(invoice_id), 0) FROM invoice)
               + row_number() OVER (ORDER BY request_id) AS invoice_id,
           issued AS issue_date, issued + term AS due_date, coalesce(line_count, 0) AS line_count,
           coalesce(total, 0)::DECIMAL(14, 2) AS total_net_huf
    FROM decided
    WHERE verdict = 'accepted'
)
SELECT request_id, verdict, a.* EXCLUDE (request_id)
FROM decided LEFT JOIN accepted a USING (request_id)
