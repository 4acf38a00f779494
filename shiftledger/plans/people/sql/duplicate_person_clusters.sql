WITH RECURSIVE identifiers AS (
    SELECT person_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS value
    FROM person
    WHERE email LIKE '%@%'
    UNION ALL
    SELECT person_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM person
    WHERE length(digits) >= 7
    UNION ALL
    SELECT person_id, 'government id', hex(government_id_hash)
    FROM employee SEMI JOIN person USING (person_id)
),
links AS MATERIALIZED (
    SELECT DISTINCT x.person_id AS one, y.person_id AS other
    FROM identifiers x JOIN identifiers y USING (kind, value)
),
reachable AS (
    SELECT person_id, person_id AS reached FROM person
    UNION
    SELECT person_id, other FROM reachable JOIN links ON one = reached
)
SELECT person_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY person_id
