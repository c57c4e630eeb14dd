WITH counts AS (SELECT customer_id, shopping_mall, count(*) AS n FROM enriched_lines
                WHERE customer_id IS NOT NULL AND shopping_mall IS NOT NULL GROUP BY customer_id, shopping_mall),
best AS (SELECT customer_id, shopping_mall, n,
                row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, shopping_mall) AS r FROM counts)
SELECT c.customer_id, b.shopping_mall AS mall_preference, coalesce(b.n, 0) AS lines
FROM (SELECT DISTINCT customer_id FROM enriched_lines WHERE customer_id IS NOT NULL) c
LEFT JOIN best b ON b.customer_id = c.customer_id AND b.r = 1
