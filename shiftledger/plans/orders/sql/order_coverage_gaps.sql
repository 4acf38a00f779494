WITH days AS (
    SELECT order_id, headcount_requested,
           start_date + unnest(range(end_date - start_date + 1))::INTEGER AS day
    FROM job_order
    WHERE order_status_id IN (1, 2)
),
coverage AS (
    SELECT d.*,
           (SELECT count(*) FROM job_assignment a
            WHERE a.order_id = d.order_id AND a.assignment_status_id IN (1, 2)
              AND d.day BETWEEN a.start_date AND a.end_date) AS assigned_count
    FROM days d
),
runs AS (
    SELECT *,
           day - (row_number() OVER (PARTITION BY order_id, assigned_count ORDER BY day))::INTEGER
               AS run
    FROM coverage
    WHERE assigned_count < headcount_requested
)
SELECT order_id, min(day) AS gap_start, max(day) AS gap_end, assigned_count,
       headcount_requested - assigned_count AS shortfall
FROM runs
GROUP BY order_id, assigned_count, headcount_requested, run
