WITH RECURSIVE baskets AS (
    SELECT invoice_no, list(DISTINCT product_id) AS items
    FROM enriched_lines WHERE product_id IS NOT NULL AND product_id <> '' GROUP BY invoice_no
),
n AS (SELECT count(*) AS n FROM baskets),
singles AS (
    SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM baskets)
    GROUP BY item HAVING count(*) * 100 >= (SELECT n FROM n)
),
itemsets(items, freq) AS (
    SELECT [item], freq FROM singles
    UNION ALL
    SELECT cand, freq FROM (
        SELECT list_append(f.items, s.item) AS cand,
               (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(f.items, s.item))) AS freq
        FROM itemsets f JOIN singles s ON s.item > f.items[-1]
    ) WHERE freq * 100 >= (SELECT n FROM n)
)
SELECT items, CAST(freq AS BIGINT) AS freq, freq / (SELECT n FROM n) AS support, CAST(len(items) AS INTEGER) AS length
FROM itemsets
