WITH known AS (SELECT * FROM enriched_lines WHERE age_group IS NOT NULL AND shopping_mall IS NOT NULL)
SELECT CAST(CASE g.age_group WHEN '<=18' THEN 1 WHEN '19-30' THEN 2 WHEN '31-45' THEN 3
                             WHEN '46-60' THEN 4 WHEN '60+' THEN 5 END AS INTEGER) AS band_order,
       g.age_group, m.shopping_mall, count(k.age_group) AS line_count
FROM (SELECT DISTINCT age_group FROM known) g
CROSS JOIN (SELECT DISTINCT shopping_mall FROM known) m
LEFT JOIN known k ON k.age_group = g.age_group AND k.shopping_mall = m.shopping_mall
GROUP BY g.age_group, m.shopping_mall
