WITH RECURSIVE baskets AS (
    SELECT shopping_mall, invoice_no, list(DISTINCT product_id) AS items
    FROM enriched_lines
    WHERE product_id IS NOT NULL AND product_id <> '' AND shopping_mall IS NOT NULL
    GROUP BY shopping_mall, invoice_no
),
n AS (SELECT shopping_mall, count(*) AS n FROM baskets GROUP BY shopping_mall),
singles AS (
    SELECT b.shopping_mall, b.item, count(*) AS freq
    FROM (SELECT shopping_mall, unnest(items) AS item FROM baskets) b JOIN n USING (shopping_mall)
    GROUP BY b.shopping_mall, b.item, n.n HAVING count(*) * 100 >= n.n
),
itemsets(shopping_mall, items, freq) AS (
    SELECT shopping_mall, [item], freq FROM singles
    UNION ALL
    SELECT shopping_mall, cand, freq FROM (
        SELECT f.shopping_mall, list_append(f.items, s.item) AS cand,
               (SELECT count(*) FROM baskets b WHERE b.shopping_mall = f.shopping_mall
                    AND list_has_all(b.items, list_append(f.items, s.item))) AS freq
        FROM itemsets f JOIN singles s ON s.shopping_mall = f.shopping_mall AND s.item > f.items[-1]
    ) c WHERE freq * 100 >= (SELECT n FROM n WHERE n.shopping_mall = c.shopping_mall)
),
splits AS (
    SELECT s.shopping_mall, s.items, s.freq, m.mask,
           list_filter(s.items, lambda x, i: ((m.mask >> (i - 1)) & 1) = 1) AS antecedents,
           list_filter(s.items, lambda x, i: ((m.mask >> (i - 1)) & 1) = 0) AS consequents
    FROM itemsets s, LATERAL (SELECT unnest(range(1, (1 << len(s.items)) - 1)) AS mask) m
    WHERE len(s.items) >= 2
),
rules AS (
    SELECT sp.shopping_mall, sp.antecedents, sp.consequents,
           sp.freq / n.n AS support,
           sp.freq / a.freq AS confidence,
           (sp.freq / a.freq) / (c.freq / n.n) AS lift,
           sp.freq / n.n - (a.freq / n.n) * (c.freq / n.n) AS leverage,
           CASE WHEN sp.freq = a.freq THEN 'Infinity'::DOUBLE
                ELSE (1 - c.freq / n.n) / (1 - sp.freq / a.freq) END AS conviction
    FROM splits sp
    JOIN itemsets a ON a.shopping_mall = sp.shopping_mall AND a.items = sp.antecedents
    JOIN itemsets c ON c.shopping_mall = sp.shopping_mall AND c.items = sp.consequents
    JOIN n ON n.shopping_mall = sp.shopping_mall
)
SELECT * FROM rules WHERE lift >= 1.0 AND support >= 0.01 AND confidence >= 0.3 AND lift >= 1.2
