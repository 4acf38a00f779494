WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'onboard'
),
hashes AS (
    -- UTF-16LE by hand: code points become 16-bit units, and those become byte pairs.
    SELECT request_id, sha256(unhex(left(array_to_string([
        printf('%02x%02x', unit % 256, unit // 256)
        FOR unit IN flatten([
            CASE WHEN ord(c) < 65536 THEN [ord(c)]
                 ELSE [55296 + (ord(c) - 65536) // 1024, 56320 + ord(c) % 1024] END
            FOR c IN regexp_extract_all(raw_identifier, '(?s).')
        ])
    ], ''), 400))) AS hash
    FROM requests
    WHERE raw_identifier IS NOT NULL
),
decided AS (
    SELECT *, printf('EMP-%04d', person_id) AS number,
           CASE WHEN person_id IS NULL OR start_date IS NULL THEN 'missing_value'
                WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_reference'
                WHEN person_id IN (SELECT person_id FROM employee)
                  OR number IN (SELECT employee_number FROM employee)
                  OR count(start_date) OVER (PARTITION BY person_id ORDER BY request_id) > 1
                    THEN 'duplicate'
                ELSE 'accepted' END AS verdict
    FROM requests
),
accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(employee_id), 0) FROM employee)
               + row_number() OVER (ORDER BY request_id) AS employee_id,
           number AS employee_number, 'ACTIVE' AS employee_status, hash AS government_id_hash
    FROM decided LEFT JOIN hashes USING (request_id)
    WHERE verdict = 'accepted'
)
SELECT request_id, verdict, a.* EXCLUDE (request_id)
FROM decided LEFT JOIN accepted a USING (request_id)
