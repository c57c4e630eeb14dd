SELECT shopping_mall, invoice_date, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT invoice_no) AS invoices, count(*) AS lines
FROM enriched_lines WHERE shopping_mall IS NOT NULL AND invoice_date IS NOT NULL GROUP BY shopping_mall, invoice_date
