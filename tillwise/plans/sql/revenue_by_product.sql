SELECT product_id, category, count(*) AS units, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
FROM enriched_lines WHERE category IS NOT NULL GROUP BY product_id, category
