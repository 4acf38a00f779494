WITH RECURSIVE requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'assign'
),
screened AS MATERIALIZED (
    SELECT r.request_id, r.order_id, r.employee_id, r.start_date, r.end_date,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN r.start_date < o.start_date OR r.end_date > o.end_date THEN 'outside_order'
                WHEN EXISTS (SELECT 1 FROM job_assignment a
                             WHERE a.employee_id = r.employee_id
                               AND a.assignment_status_id IN (1, 2)
                               AND a.start_date <= r.end_date AND r.start_date <= a.end_date)
                    THEN 'overlap'
                WHEN r.employee_id IS NULL OR r.start_date IS NULL OR r.end_date IS NULL
                    THEN 'missing_value'
                WHEN r.start_date > r.end_date THEN 'bad_value'
                WHEN r.employee_id NOT IN (SELECT employee_id FROM employee)
                    THEN 'unknown_reference'
                ELSE 'accepted' END AS alone
    FROM requests r LEFT JOIN job_order o ON o.order_id = r.order_id
),
-- An employee's next accepted request is the first later one that overlaps none accepted so far.
granted AS (
    SELECT employee_id, min(request_id) AS request_id,
           [arg_min([start_date, end_date], request_id)] AS held
    FROM screened
    WHERE alone = 'accepted'
    GROUP BY employee_id
    UNION ALL
    SELECT s.employee_id, min(s.request_id),
           list_append(any_value(g.held), arg_min([s.start_date, s.end_date], s.request_id))
    FROM granted g JOIN screened s ON s.employee_id = g.employee_id AND s.request_id > g.request_id
    WHERE s.alone = 'accepted'
      AND len([h FOR h IN g.held IF h[1] <= s.end_date AND s.start_date <= h[2]]) = 0
    GROUP BY s.employee_id
),
decided AS (
    SELECT request_id, order_id,
           CASE WHEN alone NOT IN ('unknown_order', 'outside_order')
                 AND EXISTS (SELECT 1 FROM granted g
                             WHERE g.employee_id = s.employee_id AND g.request_id < s.request_id
                               AND g.held[-1][1] <= s.end_date AND s.start_date <= g.held[-1][2])
                THEN 'overlap' ELSE alone END AS verdict
    FROM screened s
),
accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(assignment_id), 0) FROM job_assignment)
               + row_number() OVER (ORDER BY request_id) AS assignment_id
    FROM decided
    WHERE verdict = 'accepted'
)
SELECT request_id, verdict,
       CASE verdict WHEN 'unknown_order' THEN 50001 WHEN 'outside_order' THEN 50002
                    WHEN 'overlap' THEN 50003 END AS error_code,
       assignment_id
FROM decided LEFT JOIN accepted USING (request_id)
