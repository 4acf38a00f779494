SELECT a.assignment_id, a.start_date, a.end_date, 'ACTIVE' AS assignment_status,
       e.employee_number, p.family_name, p.given_name, o.order_number,
       c.name AS client_company, s.site_name AS client_site,
       ['Raktári dolgozó', 'Pénztáros', 'Gépkezelő', 'Sofőr', 'Irodai admin',
        'Minőségellenőr'][o.job_role_id] AS job_role_hu
FROM job_assignment a
JOIN employee e USING (employee_id)
JOIN person p USING (person_id)
JOIN job_order o USING (order_id)
JOIN client_company c USING (client_company_id)
JOIN client_site s USING (client_site_id)
WHERE a.assignment_status_id = 2 AND o.job_role_id BETWEEN 1 AND 6
