SELECT person_id, 'kept' AS action, given_name, family_name, email, phone, consent_to_contact,
       modified_at
FROM person
WHERE data_retention_until IS NULL OR data_retention_until >= DATE '2025-12-01'
UNION ALL
SELECT person_id, 'anonymized', 'Anonymized', 'Anonymized', NULL, NULL, false,
       TIMESTAMP '2025-12-01 06:00:00'
FROM person SEMI JOIN employee USING (person_id)
WHERE data_retention_until < DATE '2025-12-01'
UNION ALL
SELECT person_id, 'deleted', NULL, NULL, NULL, NULL, NULL, NULL
FROM person ANTI JOIN employee USING (person_id)
WHERE data_retention_until < DATE '2025-12-01'
