SELECT shopping_mall, month, count(DISTINCT customer_id) AS customers
FROM enriched_lines WHERE shopping_mall IS NOT NULL AND month IS NOT NULL GROUP BY shopping_mall, month
