WITH entries AS (
    SELECT * FROM change_log WHERE schema_name = 'ops' AND table_name = 'Order'
),
tested AS (
    SELECT change_log_id, key_value, [
        if(row_number() OVER trail = 1 AND action_type != 'INSERT', 'no_insert', NULL),
        if(row_number() OVER trail > 1 AND old_data IS DISTINCT FROM lag(new_data) OVER trail,
           'broken_chain', NULL),
        if(change_at < lag(change_at) OVER trail, 'time_reversed', NULL),
        if(try(json_type(coalesce(old_data, '{}'))) IS DISTINCT FROM 'OBJECT'
           OR try(json_type(coalesce(new_data, '{}'))) IS DISTINCT FROM 'OBJECT', 'bad_image', NULL),
        if(action_type = 'UPDATE' AND old_data = new_data, 'no_change', NULL)
    ] AS findings
    FROM entries
    WINDOW trail AS (PARTITION BY key_value ORDER BY change_log_id)
)
SELECT change_log_id, unnest([f FOR f IN findings IF f IS NOT NULL]) AS finding, key_value
FROM tested
