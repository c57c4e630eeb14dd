SELECT CAST(row_number() OVER (ORDER BY transactions DESC, shopping_mall) AS INTEGER) AS rank, shopping_mall, transactions
FROM (SELECT shopping_mall, count(DISTINCT invoice_no) AS transactions
      FROM enriched_lines WHERE shopping_mall IS NOT NULL GROUP BY shopping_mall)
