WITH summed AS (
    SELECT invoice_id, invoice_number, total_net_huf, count(invoice_line_id) AS line_count,
           coalesce(sum(round(quantity::DECIMAL(20, 2) * unit_price_huf, 2)), 0) AS net
    FROM invoice LEFT JOIN invoice_line USING (invoice_id)
    GROUP BY ALL
)
SELECT invoice_id, invoice_number, total_net_huf AS stored_total,
       net::DECIMAL(34, 2) AS calculated_total, (total_net_huf - net)::DECIMAL(35, 2) AS diff
FROM summed
WHERE invoice_id = (SELECT max(invoice_id) FROM invoice)
