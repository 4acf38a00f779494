WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'amend_order'
),
applied AS (
    SELECT r.*
    FROM requests r JOIN job_order o USING (order_id)
    WHERE (r.status_id NOT BETWEEN 1 AND 4
           OR r.headcount_requested NOT BETWEEN 1 AND 10000
           OR r.end_date < o.start_date
           OR r.hourly_rate_huf < 0 OR r.hourly_rate_huf >= 10000000000
           OR length(r.notes) > 400) IS NOT TRUE
)
SELECT order_id,
       coalesce(arg_max(a.status_id, request_id), o.order_status_id) AS order_status_id,
       coalesce(arg_max(a.headcount_requested, request_id), o.headcount_requested)
           AS headcount_requested,
       coalesce(arg_max(a.end_date, request_id), o.end_date) AS end_date,
       coalesce(arg_max(a.hourly_rate_huf, request_id), o.hourly_rate_huf)::DECIMAL(12, 2)
           AS hourly_rate_huf,
       coalesce(arg_max(a.notes, request_id), o.notes) AS notes,
       count(*) AS amendments,
       arg_max(requested_at, request_id) AS modified_at
FROM applied a JOIN job_order o USING (order_id)
GROUP BY order_id, o.order_status_id, o.headcount_requested, o.end_date, o.hourly_rate_huf, o.notes
