SELECT (SELECT count(*) FROM person) AS persons,
       (SELECT count(*) FROM employee) AS employees,
       (SELECT count(*) FROM job_order) AS orders,
       (SELECT count(*) FROM job_assignment) AS assignments,
       (SELECT count(*) FROM timesheet) AS timesheets,
       (SELECT count(*) FROM invoice) AS invoices
