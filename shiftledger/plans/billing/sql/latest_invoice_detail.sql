SELECT row_number() OVER (ORDER BY invoice_line_id)::INTEGER AS position,
       invoice_number, invoice_line_id, description, quantity, unit_price_huf,
       round(quantity::DECIMAL(20, 2) * unit_price_huf, 2)::DECIMAL(24, 2) AS line_net_huf
FROM invoice JOIN invoice_line USING (invoice_id)
WHERE invoice_id = (SELECT max(invoice_id) FROM invoice)
