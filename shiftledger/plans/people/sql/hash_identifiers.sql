WITH requests AS (
    SELECT DISTINCT request_id, raw_identifier FROM write_request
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
)
SELECT request_id, hash AS identifier_hash,
       (SELECT count(*) FROM employee WHERE government_id_hash = unhex(hash)) AS employee_matches,
       (SELECT count(*) FROM client_company WHERE tax_number_hash = unhex(hash)) AS client_matches
FROM hashes
