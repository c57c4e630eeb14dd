SELECT (SELECT count(DISTINCT invoice_no) FROM enriched_lines WHERE product_id IS NOT NULL AND product_id <> '') AS baskets,
       count(DISTINCT product_id) AS products
FROM enriched_lines WHERE product_id IS NOT NULL AND product_id <> ''
