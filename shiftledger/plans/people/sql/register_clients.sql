WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'register_client'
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
    SELECT *,
           CASE WHEN company_name IS NULL THEN 'missing_value'
                WHEN length(company_name) > 200 THEN 'bad_value'
                WHEN company_name IN (SELECT name FROM client_company)
                  OR request_id > min(request_id) OVER (PARTITION BY company_name) THEN 'duplicate'
                ELSE 'accepted' END AS verdict
    FROM requests
),
accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(client_company_id), 0) FROM client_company)
               + row_number() OVER (ORDER BY request_id) AS client_company_id,
           company_name AS name, hash AS tax_number_hash, true AS is_active
    FROM decided LEFT JOIN hashes USING (request_id)
    WHERE verdict = 'accepted'
)
SELECT request_id, verdict, a.* EXCLUDE (request_id)
FROM decided LEFT JOIN accepted a USING (request_id)
