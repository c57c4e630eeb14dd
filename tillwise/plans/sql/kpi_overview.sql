SELECT CAST(sum(amount) AS DECIMAL(38, 2)) AS total_revenue,
       count(*) AS total_orders,
       (SELECT count(DISTINCT customer_id) FROM enriched_lines) AS total_customers,
       avg(CAST(qty AS DOUBLE)) AS avg_basket_size,
       avg(CAST(amount AS DOUBLE)) AS avg_basket_value
FROM (SELECT invoice_no, sum(quantity) AS qty, coalesce(sum(line_amount), 0) AS amount
      FROM enriched_lines GROUP BY invoice_no)
