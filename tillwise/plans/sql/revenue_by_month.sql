SELECT month, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
FROM enriched_lines WHERE month IS NOT NULL GROUP BY month
