SELECT person_id, given_name, family_name, left(email, 1) || 'XXX@XXXX.com' AS email,
       CASE WHEN length(phone) <= 4 THEN 'XXXXXXX'
            ELSE left(phone, 2) || 'XXXXXXX' || right(phone, 2) END AS phone
FROM person
