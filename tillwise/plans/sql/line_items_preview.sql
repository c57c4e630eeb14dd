SELECT *, CAST(row_number() OVER (ORDER BY invoice_no, line_no, received_at) AS INTEGER) AS position
FROM line_items ORDER BY invoice_no, line_no, received_at LIMIT 5
