SELECT month, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM (SELECT month, category, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
      FROM enriched_lines WHERE month IS NOT NULL AND category IS NOT NULL GROUP BY month, category)
