SELECT CAST(dense_rank() OVER (ORDER BY category_total DESC, category) AS INTEGER) AS category_rank,
       category, category_total, rank, product_id, revenue
FROM (
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY category) AS DECIMAL(38, 2)) AS category_total FROM (
        SELECT category, product_id, revenue,
               CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
        FROM (SELECT category, product_id, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
              FROM enriched_lines WHERE category IS NOT NULL GROUP BY category, product_id)
    ) WHERE rank <= 10
)
