SELECT CAST(row_number() OVER (ORDER BY revenue DESC, shopping_mall) AS INTEGER) AS rank, shopping_mall, revenue
FROM (SELECT shopping_mall, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
      FROM enriched_lines WHERE shopping_mall IS NOT NULL GROUP BY shopping_mall)
