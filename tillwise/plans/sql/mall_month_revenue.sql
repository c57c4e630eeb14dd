SELECT shopping_mall, month, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT invoice_no) AS invoices
FROM enriched_lines WHERE shopping_mall IS NOT NULL AND month IS NOT NULL GROUP BY shopping_mall, month
