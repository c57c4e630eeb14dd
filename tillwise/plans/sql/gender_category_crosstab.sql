WITH known AS (SELECT * FROM enriched_lines WHERE gender IS NOT NULL AND category IS NOT NULL)
SELECT g.gender, c.category, count(k.gender) AS line_count
FROM (SELECT DISTINCT gender FROM known) g
CROSS JOIN (SELECT DISTINCT category FROM known) c
LEFT JOIN known k ON k.gender = g.gender AND k.category = c.category
GROUP BY g.gender, c.category
