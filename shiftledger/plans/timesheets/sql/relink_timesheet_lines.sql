WITH unlinked AS (
    SELECT l.*, t.employee_id
    FROM timesheet_line l JOIN timesheet t USING (timesheet_id)
    WHERE l.order_id IS NULL OR l.assignment_id IS NULL
),
options AS (
    SELECT l.timesheet_line_id, a.order_id, a.assignment_id
    FROM unlinked l JOIN job_assignment a USING (assignment_id)
    UNION ALL
    SELECT l.timesheet_line_id, a.order_id, a.assignment_id
    FROM unlinked l JOIN job_assignment a USING (employee_id)
    WHERE l.assignment_id IS NULL AND a.assignment_status_id IN (1, 2, 3)
      AND l.work_date BETWEEN a.start_date AND a.end_date
      AND (l.order_id IS NULL OR l.order_id = a.order_id)
)
SELECT timesheet_line_id,
       CASE count(o.assignment_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked'
                                   ELSE 'ambiguous' END AS outcome,
       count(o.assignment_id) AS candidates,
       if(candidates = 1, min(o.order_id), l.order_id) AS order_id,
       if(candidates = 1, min(o.assignment_id), l.assignment_id) AS assignment_id
FROM unlinked l LEFT JOIN options o USING (timesheet_line_id)
GROUP BY timesheet_line_id, l.order_id, l.assignment_id
