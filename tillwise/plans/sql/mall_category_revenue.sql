SELECT shopping_mall, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY shopping_mall) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY shopping_mall) AS DOUBLE) END AS share
FROM (SELECT shopping_mall, category, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
      FROM enriched_lines WHERE shopping_mall IS NOT NULL AND category IS NOT NULL GROUP BY shopping_mall, category)
