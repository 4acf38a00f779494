WITH calendar AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-11-30', INTERVAL 1 DAY))::DATE AS day
),
days AS (
    SELECT e.employee_id, c.day, strftime(c.day, '%Y-%m') AS year_month,
           EXISTS (SELECT 1 FROM job_assignment a
                   WHERE a.employee_id = e.employee_id AND a.assignment_status_id IN (1, 2, 3)
                     AND c.day BETWEEN a.start_date AND a.end_date) AS assigned
    FROM employee e
    JOIN calendar c ON c.day BETWEEN e.start_date AND coalesce(e.end_date, DATE '9999-12-31')
),
marked AS (
    SELECT *,
           day - (row_number() OVER (PARTITION BY employee_id, assigned ORDER BY day))::INTEGER AS run
    FROM days
),
runs AS (
    SELECT employee_id, year_month, count(*) AS days, count(*) FILTER (NOT assigned) AS idle
    FROM marked
    GROUP BY employee_id, year_month, assigned, run
)
SELECT employee_id, year_month, sum(days)::INTEGER AS employed_days,
       sum(days - idle)::INTEGER AS assigned_days, sum(idle)::INTEGER AS idle_days,
       max(idle)::INTEGER AS longest_idle_run
FROM runs
GROUP BY employee_id, year_month
