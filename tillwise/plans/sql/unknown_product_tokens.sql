SELECT product_id, count(*) AS lines, count(DISTINCT invoice_no) AS invoices
FROM enriched_lines WHERE category IS NULL AND product_id IS NOT NULL AND product_id <> ''
GROUP BY product_id
