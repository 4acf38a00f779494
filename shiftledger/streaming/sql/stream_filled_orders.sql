SELECT order_id, headcount_requested, count(*) OVER (PARTITION BY order_id) AS assigned_count,
       assignment_id AS filling_assignment_id, a.created_at AS filled_at
FROM job_assignment a JOIN job_order USING (order_id)
WHERE assignment_status_id IN (1, 2) AND order_status_id = 1
QUALIFY headcount_requested
    = row_number() OVER (PARTITION BY order_id ORDER BY a.created_at, assignment_id)
