SELECT count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories,
       count(DISTINCT shopping_mall) AS malls, min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM enriched_lines
