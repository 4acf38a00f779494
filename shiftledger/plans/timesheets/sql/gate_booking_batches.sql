WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'book_hours'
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
    FROM requests
),
batches AS (
    SELECT batch_id, unnest(['abort', 'quarantine']) AS mode, count(*) AS size,
           count(*) FILTER (verdict != 'accepted') AS bad_rows,
           coalesce(sum(hours) FILTER (verdict = 'accepted'), 0) AS good_hours
    FROM decided
    GROUP BY batch_id
)
SELECT batch_id, mode, bad_rows,
       CASE WHEN mode = 'abort' AND bad_rows > 0 THEN 0 ELSE size - bad_rows END AS accepted_rows,
       size - accepted_rows AS rejected_rows,
       (CASE WHEN accepted_rows > 0 THEN good_hours ELSE 0 END)::DECIMAL(15, 2) AS accepted_hours
FROM batches
