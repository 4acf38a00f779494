WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'assign'
),
flagged AS (
    SELECT r.batch_id,
           EXISTS (SELECT 1 FROM job_assignment a
                   WHERE a.employee_id = r.employee_id AND a.assignment_status_id IN (1, 2)
                     AND a.start_date <= r.end_date AND r.start_date <= a.end_date) AS with_stored,
           EXISTS (SELECT 1 FROM requests a
                   WHERE a.employee_id = r.employee_id AND a.batch_id = r.batch_id
                     AND a.request_id != r.request_id
                     AND a.start_date <= r.end_date AND r.start_date <= a.end_date) AS with_batch
    FROM requests r
    WHERE r.employee_id IS NOT NULL AND r.start_date IS NOT NULL AND r.end_date IS NOT NULL
)
SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (with_stored) AS stored_clashes,
       count(*) FILTER (with_batch) AS batch_clashes,
       CASE WHEN stored_clashes + batch_clashes = 0 THEN 'committed' ELSE 'rolled_back' END AS verdict
FROM flagged
GROUP BY batch_id
