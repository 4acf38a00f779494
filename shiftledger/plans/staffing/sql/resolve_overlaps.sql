WITH RECURSIVE live AS (
    SELECT * FROM job_assignment WHERE assignment_status_id IN (1, 2)
),
-- An employee's next kept assignment is the first later one that overlaps none kept so far.
kept AS (
    SELECT employee_id, min(assignment_id) AS assignment_id,
           [arg_min([start_date, end_date], assignment_id)] AS held
    FROM live
    GROUP BY employee_id
    UNION ALL
    SELECT a.employee_id, min(a.assignment_id),
           list_append(any_value(k.held), arg_min([a.start_date, a.end_date], a.assignment_id))
    FROM kept k JOIN live a ON a.employee_id = k.employee_id AND a.assignment_id > k.assignment_id
    WHERE len([h FOR h IN k.held IF h[1] <= a.end_date AND a.start_date <= h[2]]) = 0
    GROUP BY a.employee_id
)
SELECT a.assignment_id, a.employee_id, min(k.assignment_id) AS blocked_by, count(*) AS blockers
FROM live a JOIN kept k ON k.employee_id = a.employee_id AND k.assignment_id < a.assignment_id
WHERE k.held[-1][1] <= a.end_date AND a.start_date <= k.held[-1][2]
GROUP BY a.assignment_id, a.employee_id
