SELECT category, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM (SELECT category, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
      FROM enriched_lines WHERE category IS NOT NULL GROUP BY category)
