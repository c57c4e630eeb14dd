SELECT invoice_no, list_sort(list(DISTINCT product_id)) AS items, CAST(count(DISTINCT product_id) AS INTEGER) AS size
FROM enriched_lines WHERE product_id IS NOT NULL AND product_id <> '' GROUP BY invoice_no
