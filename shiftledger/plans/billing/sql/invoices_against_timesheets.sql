WITH counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
),
worked AS (
    SELECT invoice_id, order_id, greatest(round(sum(weighted), 2), 0) AS hours
    FROM counted JOIN job_order USING (order_id) JOIN invoice USING (client_company_id)
    WHERE work_date BETWEEN period_start AND period_end
    GROUP BY invoice_id, order_id
),
billed AS (
    SELECT invoice_id, order_id, sum(quantity) AS quantity
    FROM invoice_line JOIN invoice USING (invoice_id)
    WHERE order_id IS NOT NULL
    GROUP BY invoice_id, order_id
)
SELECT invoice_id, order_id, coalesce(quantity, 0)::DECIMAL(22, 2) AS billed_quantity,
       coalesce(hours, 0)::DECIMAL(22, 2) AS worked_quantity,
       (worked_quantity - billed_quantity)::DECIMAL(23, 2) AS missing_quantity
FROM worked FULL JOIN billed USING (invoice_id, order_id)
WHERE missing_quantity != 0
