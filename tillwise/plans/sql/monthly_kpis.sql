SELECT i.month, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_revenue, count(*) AS total_orders,
       any_value(c.customers) AS total_customers,
       avg(CAST(qty AS DOUBLE)) AS avg_basket_size, avg(CAST(amount AS DOUBLE)) AS avg_basket_value
FROM (SELECT month, invoice_no, sum(quantity) AS qty, coalesce(sum(line_amount), 0) AS amount
      FROM enriched_lines WHERE month IS NOT NULL GROUP BY month, invoice_no) i
JOIN (SELECT month, count(DISTINCT customer_id) AS customers FROM enriched_lines
      WHERE month IS NOT NULL GROUP BY month) c ON c.month = i.month
GROUP BY i.month
