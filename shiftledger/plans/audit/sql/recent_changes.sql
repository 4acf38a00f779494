SELECT row_number() OVER (ORDER BY change_log_id DESC)::INTEGER AS position,
       change_log_id, change_at, change_by, action_type, key_value
FROM change_log
QUALIFY position <= 10
