WITH strong AS ({{strong_rules}}),
monthly AS (
    SELECT month, invoice_no, list(DISTINCT product_id) AS items
    FROM enriched_lines
    WHERE product_id IS NOT NULL AND product_id <> '' AND month IS NOT NULL
    GROUP BY month, invoice_no
),
counts AS (
    SELECT m.month, r.antecedents, r.consequents,
           count(*) AS baskets,
           count(*) FILTER (WHERE list_has_all(m.items, list_concat(r.antecedents, r.consequents))) AS n_s,
           count(*) FILTER (WHERE list_has_all(m.items, r.antecedents)) AS n_a,
           count(*) FILTER (WHERE list_has_all(m.items, r.consequents)) AS n_c
    FROM monthly m CROSS JOIN strong r
    GROUP BY m.month, r.antecedents, r.consequents
)
SELECT month, antecedents, consequents, baskets,
       n_s / baskets AS support,
       CASE WHEN n_a > 0 THEN n_s / n_a END AS confidence,
       CASE WHEN n_a > 0 AND n_c > 0 THEN (n_s / n_a) / (n_c / baskets) END AS lift
FROM counts
