WITH sets AS ({{frequent_itemsets}}),
n AS (SELECT count(DISTINCT invoice_no) AS n FROM enriched_lines WHERE product_id IS NOT NULL AND product_id <> ''),
splits AS (
    SELECT s.items, s.freq, m.mask,
           list_filter(s.items, lambda x, i: ((m.mask >> (i - 1)) & 1) = 1) AS antecedents,
           list_filter(s.items, lambda x, i: ((m.mask >> (i - 1)) & 1) = 0) AS consequents
    FROM sets s, LATERAL (SELECT unnest(range(1, (1 << s.length) - 1)) AS mask) m
    WHERE s.length >= 2
)
SELECT sp.antecedents, sp.consequents,
       sp.freq / n.n AS support,
       sp.freq / a.freq AS confidence,
       (sp.freq / a.freq) / (c.freq / n.n) AS lift,
       sp.freq / n.n - (a.freq / n.n) * (c.freq / n.n) AS leverage,
       CASE WHEN sp.freq = a.freq THEN 'Infinity'::DOUBLE
            ELSE (1 - c.freq / n.n) / (1 - sp.freq / a.freq) END AS conviction
FROM splits sp
JOIN sets a ON a.items = sp.antecedents
JOIN sets c ON c.items = sp.consequents
CROSS JOIN n
