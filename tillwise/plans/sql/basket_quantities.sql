SELECT invoice_no, product_id, CAST(sum(quantity) AS BIGINT) AS quantity
FROM enriched_lines WHERE product_id IS NOT NULL GROUP BY invoice_no, product_id
