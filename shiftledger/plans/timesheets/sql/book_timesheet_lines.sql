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
accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(timesheet_line_id), 0) FROM timesheet_line)
               + row_number() OVER (ORDER BY request_id) AS timesheet_line_id,
           order_id, work_date, TRY_CAST(hours AS DECIMAL(5, 2)) AS hours
    FROM decided
    WHERE verdict = 'accepted'
)
SELECT request_id, verdict, a.* EXCLUDE (request_id)
FROM decided LEFT JOIN accepted a USING (request_id)
