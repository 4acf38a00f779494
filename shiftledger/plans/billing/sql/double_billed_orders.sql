WITH billed AS (
    SELECT order_id, invoice_id, period_start, period_end, sum(quantity)::DECIMAL(22, 2) AS quantity
    FROM invoice_line JOIN invoice USING (invoice_id)
    GROUP BY ALL
)
SELECT order_id, x.invoice_id AS invoice_id_1, y.invoice_id AS invoice_id_2,
       greatest(x.period_start, y.period_start) AS shared_from,
       least(x.period_end, y.period_end) AS shared_to,
       x.quantity AS quantity_1, y.quantity AS quantity_2
FROM billed x JOIN billed y USING (order_id)
WHERE x.invoice_id < y.invoice_id AND shared_from <= shared_to
