WITH known AS (SELECT * FROM enriched_lines WHERE customer_id IS NOT NULL AND category IS NOT NULL)
SELECT c.customer_id, k.category, CAST(coalesce(sum(l.line_amount), 0) AS DECIMAL(38, 2)) AS spend
FROM (SELECT DISTINCT customer_id FROM known) c
CROSS JOIN (SELECT DISTINCT category FROM known) k
LEFT JOIN known l ON l.customer_id = c.customer_id AND l.category = k.category
GROUP BY c.customer_id, k.category
