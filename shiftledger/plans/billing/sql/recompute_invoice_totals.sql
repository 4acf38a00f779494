WITH summed AS (
    SELECT invoice_id, invoice_number, total_net_huf, count(invoice_line_id) AS line_count,
           coalesce(sum(round(quantity::DECIMAL(20, 2) * unit_price_huf, 2)), 0) AS net
    FROM invoice LEFT JOIN invoice_line USING (invoice_id)
    GROUP BY ALL
)
SELECT invoice_id, invoice_number, total_net_huf AS old_total_huf,
       TRY_CAST(net AS DECIMAL(14, 2)) AS new_total_huf, line_count
FROM summed
WHERE new_total_huf != old_total_huf
