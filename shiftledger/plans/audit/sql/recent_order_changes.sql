SELECT row_number() OVER (ORDER BY change_log_id DESC)::INTEGER AS position,
       change_log_id, change_at, change_by, action_type, key_value, old_data, new_data
FROM change_log
WHERE schema_name = 'ops' AND table_name = 'Order'
QUALIFY position <= 20
