SELECT CAST(min(isodow(invoice_date)) AS INTEGER) AS day_order, weekday,
       CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue
FROM enriched_lines WHERE invoice_date IS NOT NULL GROUP BY weekday
