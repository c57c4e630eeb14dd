-- Pairs of categories bought in the same basket: baskets with both, support
-- over baskets with a known category, confidence both ways and lift.
WITH basket_cats AS (
    SELECT DISTINCT invoice_no, category FROM enriched_lines WHERE category IS NOT NULL
),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM basket_cats),
singles AS (SELECT category, count(*) AS n FROM basket_cats GROUP BY category),
pairs AS (
    SELECT x.category AS category_a, y.category AS category_b, count(*) AS baskets
    FROM basket_cats x JOIN basket_cats y ON x.invoice_no = y.invoice_no AND x.category < y.category
    GROUP BY 1, 2
)
SELECT p.category_a, p.category_b, p.baskets,
       p.baskets / t.n AS support,
       p.baskets / a.n AS confidence_a_b,
       p.baskets / b.n AS confidence_b_a,
       p.baskets * t.n / (a.n * b.n) AS lift
FROM pairs p
JOIN singles a ON a.category = p.category_a
JOIN singles b ON b.category = p.category_b
CROSS JOIN total t
