WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'set_status'
),
standing AS (
    SELECT assignment_id, max(request_id) AS request_id, arg_max(status_id, request_id) AS status_id
    FROM requests
    WHERE status_id BETWEEN 1 AND 4
    GROUP BY assignment_id
),
then_live AS (
    SELECT a.*
    FROM job_assignment a LEFT JOIN standing s USING (assignment_id)
    WHERE coalesce(s.status_id, a.assignment_status_id) IN (1, 2)
),
clashing AS (
    SELECT x.assignment_id
    FROM then_live x JOIN then_live y USING (employee_id)
    WHERE x.assignment_id != y.assignment_id
      AND x.start_date <= y.end_date AND y.start_date <= x.end_date
),
decided AS (
    SELECT r.request_id, r.assignment_id, r.status_id, a.assignment_status_id AS old_status_id,
           CASE WHEN r.assignment_id IS NULL OR r.status_id IS NULL THEN 'missing_value'
                WHEN a.assignment_id IS NULL OR r.status_id NOT BETWEEN 1 AND 4
                    THEN 'unknown_reference'
                WHEN r.request_id NOT IN (SELECT request_id FROM standing) THEN 'superseded'
                WHEN r.assignment_id IN (SELECT assignment_id FROM clashing) THEN 'overlap'
                ELSE 'applied' END AS verdict
    FROM requests r LEFT JOIN job_assignment a ON a.assignment_id = r.assignment_id
)
SELECT request_id, verdict, old_status_id,
       coalesce(max(status_id) FILTER (verdict = 'applied') OVER (PARTITION BY assignment_id),
                old_status_id) AS final_status_id
FROM decided
