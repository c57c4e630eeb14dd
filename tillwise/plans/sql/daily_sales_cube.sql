SELECT invoice_date, shopping_mall, category, product_id, payment_method,
       count(*) AS units, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
FROM enriched_lines
GROUP BY invoice_date, shopping_mall, category, product_id, payment_method
