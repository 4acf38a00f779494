WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents
    UNION ALL
    SELECT NULL, true, text FROM benchmark
),
features AS (
    SELECT doc_id, is_target,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
),
spellings AS (
    SELECT word, hex(word) AS digits FROM (SELECT DISTINCT word FROM features)
),
-- CRC-32 one bit at a time, from the lowest bit of each byte.
buckets AS (
    SELECT word,
           xor(4294967295, list_reduce(
               list_transform(range(4 * length(digits)),
                   lambda i: (('0x' || digits[i // 8 * 2 + 1 : i // 8 * 2 + 2])::BIGINT >> (i % 8)) & 1),
               lambda register, one: xor(register >> 1, (xor(register, one) & 1) * 3988292384),
               4294967295)) % 10000 AS bucket
    FROM spellings
),
counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
    FROM features JOIN buckets USING (word)
    GROUP BY bucket
),
gains AS (
    SELECT bucket,
           floor(1000 * ln((t + 1)::DOUBLE * (sum(s) OVER () + 10000)
                           / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(*) AS n_features, sum(gain)::BIGINT AS weight
    FROM features JOIN buckets USING (word) JOIN gains USING (bucket)
    WHERE NOT is_target
    GROUP BY doc_id
),
scored AS (
    SELECT doc_id, coalesce(w.n_features, 0) AS n_features, coalesce(w.weight, 0) AS weight,
           coalesce(w.weight, 0) + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[1:8])::BIGINT::DOUBLE + 0.5) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN weights w USING (doc_id)
),
placed AS (
    SELECT *,
           row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
           count(*) FILTER (n_features >= 20) OVER () AS n_eligible
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= 10 * n_eligible // 100 THEN place END AS rank
FROM placed
