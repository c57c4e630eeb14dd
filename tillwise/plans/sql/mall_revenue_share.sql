SELECT rank, shopping_mall, revenue, share,
       sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, shopping_mall) AS INTEGER) AS rank, shopping_mall, revenue,
           CASE WHEN sum(revenue) OVER () = 0 THEN NULL
                ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
    FROM (SELECT shopping_mall, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
          FROM enriched_lines WHERE shopping_mall IS NOT NULL GROUP BY shopping_mall)
)
