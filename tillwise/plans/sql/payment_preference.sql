WITH counts AS (SELECT customer_id, payment_method, count(*) AS n FROM enriched_lines
                WHERE customer_id IS NOT NULL AND payment_method IS NOT NULL GROUP BY customer_id, payment_method),
best AS (SELECT customer_id, payment_method, n,
                row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, payment_method) AS r FROM counts)
SELECT c.customer_id, b.payment_method AS payment_preference, coalesce(b.n, 0) AS lines
FROM (SELECT DISTINCT customer_id FROM enriched_lines WHERE customer_id IS NOT NULL) c
LEFT JOIN best b ON b.customer_id = c.customer_id AND b.r = 1
