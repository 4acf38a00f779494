WITH business_keys (table_name, rule, row_id, number, text) AS (
    SELECT 'employee', 'person_id', employee_id, person_id, '' FROM employee
    UNION ALL SELECT 'employee', 'employee_number', employee_id, 0, employee_number FROM employee
    UNION ALL SELECT 'client_company', 'name', client_company_id, 0, name FROM client_company
    UNION ALL SELECT 'client_site', 'client_company_id,site_name', client_site_id, client_company_id, site_name
              FROM client_site
    UNION ALL SELECT 'job_order', 'order_number', order_id, 0, order_number FROM job_order
    UNION ALL SELECT 'invoice', 'invoice_number', invoice_id, 0, invoice_number FROM invoice
),
-- What the collations amount to for Latin letters with accents.
folded AS (
    SELECT table_name, rule, row_id, number, unnest(range(5)) AS place,
           unnest(['UTF8_BINARY', 'UTF8_BINARY_RTRIM', 'UTF8_LCASE_RTRIM',
                   'UNICODE_CI_RTRIM', 'UNICODE_CI_AI_RTRIM']) AS "collation",
           unnest([text, rtrim(text, ' '), lower(rtrim(text, ' ')),
                   lower(nfc_normalize(rtrim(text, ' '))), lower(strip_accents(rtrim(text, ' ')))]) AS form
    FROM business_keys
),
conflicts AS (
    SELECT *, count(*) OVER holders AS copies, min(row_id) OVER holders AS first_row_id
    FROM folded
    WINDOW holders AS (PARTITION BY table_name, rule, place, number, form)
    QUALIFY copies > 1
)
SELECT table_name, rule, row_id, "collation", copies, first_row_id
FROM conflicts
QUALIFY row_number() OVER (PARTITION BY table_name, rule, row_id ORDER BY place) = 1
