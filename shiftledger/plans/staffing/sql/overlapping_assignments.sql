WITH live AS (
    SELECT a.*, ['PLANNED', 'ACTIVE'][a.assignment_status_id] AS status, o.order_number
    FROM job_assignment a JOIN job_order o USING (order_id)
    WHERE a.assignment_status_id IN (1, 2)
)
SELECT employee_number, family_name || ' ' || given_name AS employee_name,
       x.assignment_id AS assignment_id_1, x.start_date AS start_1, x.end_date AS end_1,
       x.status AS status_1, x.order_number AS order_1,
       y.assignment_id AS assignment_id_2, y.start_date AS start_2, y.end_date AS end_2,
       y.status AS status_2, y.order_number AS order_2
FROM live x
JOIN live y USING (employee_id)
JOIN employee USING (employee_id)
JOIN person USING (person_id)
WHERE x.assignment_id < y.assignment_id
  AND x.start_date <= y.end_date AND y.start_date <= x.end_date
