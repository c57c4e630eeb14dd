SELECT shopping_mall, size, baskets, baskets / sum(baskets) OVER (PARTITION BY shopping_mall) AS share
FROM (
    SELECT shopping_mall, size, count(*) AS baskets FROM (
        SELECT shopping_mall, invoice_no, CAST(count(DISTINCT product_id) AS INTEGER) AS size
        FROM enriched_lines
        WHERE product_id IS NOT NULL AND product_id <> '' AND shopping_mall IS NOT NULL
        GROUP BY shopping_mall, invoice_no
    ) GROUP BY shopping_mall, size
)
