WITH counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
)
SELECT row_number() OVER (ORDER BY sum(weighted) DESC, employee_id)::INTEGER AS position,
       employee_id, employee_number, family_name || ' ' || given_name AS full_name,
       sum(hours)::DECIMAL(15, 2) AS raw_hours, sum(weighted)::DECIMAL(22, 5) AS weighted_hours
FROM counted JOIN employee USING (employee_id) JOIN person USING (person_id)
WHERE work_date BETWEEN DATE '2025-11-17' AND DATE '2025-11-30'
GROUP BY employee_id, employee_number, family_name, given_name
QUALIFY position <= 5
