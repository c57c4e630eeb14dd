SELECT count(*) AS customers, avg(CAST(spend AS DOUBLE)) AS avg_customer_value
FROM (SELECT customer_id, coalesce(sum(line_amount), 0) AS spend FROM enriched_lines
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
