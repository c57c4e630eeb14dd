SELECT payment_method, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
FROM enriched_lines WHERE payment_method IS NOT NULL GROUP BY payment_method
