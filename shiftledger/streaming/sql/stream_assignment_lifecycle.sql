WITH RECURSIVE calls AS MATERIALIZED (
    FROM (SELECT *, 0 AS feed FROM write_request UNION ALL BY NAME SELECT *, 1 AS feed FROM followup_request)
    WHERE kind IN ('assign', 'set_status')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feed) = 1
),
-- Each call with the name of its assignment, and its verdict if no schedule were in the way.
screened AS MATERIALIZED (
    SELECT request_id, kind, 'call ' || request_id AS name, 1::SMALLINT AS wanted,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN c.start_date < o.start_date OR c.end_date > o.end_date THEN 'outside_order'
                WHEN employee_id IS NULL OR c.start_date IS NULL OR c.end_date IS NULL
                    THEN 'missing_value'
                WHEN c.start_date > c.end_date THEN 'bad_value'
                WHEN employee_id NOT IN (SELECT employee_id FROM employee) THEN 'unknown_reference'
                ELSE 'accepted' END AS alone
    FROM calls c LEFT JOIN job_order o ON o.order_id = c.order_id
    WHERE kind = 'assign'
    UNION ALL
    SELECT request_id, kind, coalesce('call ' || assignment_ref, 'id ' || assignment_id) AS name, status_id,
           CASE WHEN name IS NULL OR status_id IS NULL THEN 'missing_value'
                WHEN status_id NOT BETWEEN 1 AND 4 THEN 'unknown_reference'
                ELSE 'accepted' END
    FROM calls
    WHERE kind = 'set_status'
),
periods AS MATERIALIZED (
    SELECT 'id ' || assignment_id AS name, employee_id, start_date, end_date, assignment_status_id AS status
    FROM job_assignment
    UNION ALL
    SELECT 'call ' || request_id, employee_id, start_date, end_date, NULL FROM calls WHERE kind = 'assign'
),
turns AS MATERIALIZED (
    SELECT request_id, kind, alone, employee_id,
           {'name': name, 'start_date': start_date, 'end_date': end_date, 'status': wanted} AS own,
           row_number() OVER (PARTITION BY employee_id ORDER BY request_id) AS turn
    FROM screened JOIN periods USING (name)
    WHERE alone = 'accepted' OR kind = 'assign' AND alone IN ('bad_value', 'unknown_reference')
),
-- Each step makes the next call of every employee, and carries all their assignments along.
steps AS (
    SELECT employee_id, 0::BIGINT AS turn, NULL::BIGINT AS request_id, NULL::SMALLINT AS old_status,
           NULL::VARCHAR AS outcome,
           coalesce(list({'name': name, 'start_date': start_date, 'end_date': end_date, 'status': status})
                        FILTER (status IS NOT NULL), []) AS held
    FROM periods
    GROUP BY employee_id
    UNION ALL
    SELECT employee_id, turn, request_id, found, verdict,
           if(verdict = 'accepted', list_append(others, own), held)
    FROM (
        SELECT *,
               CASE WHEN kind = 'set_status' AND found IS NULL THEN 'unknown_reference'
                    WHEN own.status IN (1, 2) AND len(list_filter(others, lambda h:
                        h.status IN (1, 2) AND h.start_date <= own.end_date AND own.start_date <= h.end_date
                    )) > 0 THEN 'overlap'
                    ELSE alone END AS verdict
        FROM (
            SELECT t.*, s.held,
                   list_filter(s.held, lambda h: h.name = own.name)[1].status AS found,
                   list_filter(s.held, lambda h: h.name <> own.name) AS others
            FROM steps s JOIN turns t ON t.employee_id = s.employee_id AND t.turn = s.turn + 1
        )
    )
)
SELECT request_id, kind,
       coalesce(outcome, nullif(alone, 'accepted'), 'unknown_reference') AS verdict,
       if(outcome = 'accepted', employee_id, NULL) AS employee_id,
       if(outcome = 'accepted', old_status, NULL) AS old_status_id,
       if(outcome = 'accepted', wanted, NULL) AS new_status_id
FROM screened LEFT JOIN steps USING (request_id)
