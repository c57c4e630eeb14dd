WITH known AS (SELECT * FROM enriched_lines WHERE customer_id IS NOT NULL AND category IS NOT NULL),
spend AS (
    SELECT c.customer_id, k.category, coalesce(sum(l.line_amount), 0) AS spend
    FROM (SELECT DISTINCT customer_id FROM known) c
    CROSS JOIN (SELECT DISTINCT category FROM known) k
    LEFT JOIN known l ON l.customer_id = c.customer_id AND l.category = k.category
    GROUP BY c.customer_id, k.category
)
SELECT customer_id, category,
       CASE WHEN sum(spend) OVER (PARTITION BY customer_id) = 0 THEN NULL
            ELSE CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY customer_id) AS DOUBLE) END AS share
FROM spend
