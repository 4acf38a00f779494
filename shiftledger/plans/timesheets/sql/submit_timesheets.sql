WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'submit_timesheet'
),
decided AS (
    SELECT *,
           CASE WHEN employee_id IS NULL OR start_date IS NULL OR end_date IS NULL
                    THEN 'missing_value'
                WHEN start_date > end_date THEN 'bad_value'
                WHEN employee_id NOT IN (SELECT employee_id FROM employee) THEN 'unknown_reference'
                ELSE 'accepted' END AS verdict
    FROM requests
),
accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(timesheet_id), 0) FROM timesheet)
               + row_number() OVER (ORDER BY request_id) AS timesheet_id,
           employee_id, start_date AS period_start, end_date AS period_end,
           CASE WHEN submit IS NOT FALSE THEN requested_at END AS submitted_at
    FROM decided
    WHERE verdict = 'accepted'
)
SELECT request_id, verdict, a.* EXCLUDE (request_id)
FROM decided LEFT JOIN accepted a USING (request_id)
