SELECT row_number() OVER (ORDER BY invoice_id DESC)::INTEGER AS position,
       invoice_id, invoice_number, total_net_huf, issue_date, due_date
FROM invoice
QUALIFY position <= 10
