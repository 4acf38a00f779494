WITH requests AS (
    SELECT DISTINCT *
    FROM write_request
    WHERE kind = 'save_person'
      AND (length(given_name) > 80 OR length(family_name) > 80 OR length(email) > 254
           OR length(phone) > 30) IS NOT TRUE
),
edits AS (
    SELECT person_id,
           arg_max(given_name, request_id) AS given_name,
           arg_max(family_name, request_id) AS family_name,
           arg_max(email, request_id) AS email,
           arg_max(phone, request_id) AS phone,
           arg_max(consent_to_contact, request_id) AS consent_to_contact,
           arg_max(requested_at, request_id) AS modified_at
    FROM requests
    GROUP BY person_id
)
SELECT person_id,
       coalesce(e.given_name, p.given_name) AS given_name,
       coalesce(e.family_name, p.family_name) AS family_name,
       coalesce(e.email, p.email) AS email,
       coalesce(e.phone, p.phone) AS phone,
       is_demo_data,
       coalesce(e.consent_to_contact, p.consent_to_contact) AS consent_to_contact,
       data_retention_until, created_at,
       coalesce(e.modified_at, p.modified_at) AS modified_at,
       if(e.modified_at IS NULL, 'kept', 'updated') AS action
FROM person p LEFT JOIN edits e USING (person_id)
UNION ALL
SELECT (SELECT coalesce(max(person_id), 0) FROM person) + row_number() OVER (ORDER BY request_id),
       given_name, family_name, email, phone, true, coalesce(consent_to_contact, false), NULL,
       requested_at, requested_at, 'inserted'
FROM requests
WHERE person_id IS NULL AND given_name IS NOT NULL AND family_name IS NOT NULL
