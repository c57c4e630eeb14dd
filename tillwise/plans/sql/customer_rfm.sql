SELECT customer_id, max(invoice_date) AS last_purchase,
       CAST(date_diff('day', max(invoice_date), (SELECT max(invoice_date) + INTERVAL 1 DAY FROM enriched_lines)) AS INTEGER) AS recency,
       count(DISTINCT invoice_no) AS frequency,
       CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS monetary
FROM enriched_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
