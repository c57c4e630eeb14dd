SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank, category, revenue
FROM (SELECT category, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
      FROM enriched_lines WHERE category IS NOT NULL GROUP BY category)
