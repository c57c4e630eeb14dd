WITH known AS (SELECT shopping_mall, CAST(age AS DOUBLE) AS x FROM enriched_lines
               WHERE shopping_mall IS NOT NULL AND age IS NOT NULL),
span AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM known),
binned AS (
    SELECT k.shopping_mall,
           (SELECT max(b) FROM range(0, 15) r(b) WHERE k.x >= s.lo + b * (s.hi - s.lo) / 15) AS bin
    FROM known k, span s
)
SELECT m.shopping_mall, CAST(r.b AS INTEGER) AS bin,
       s.lo + r.b * (s.hi - s.lo) / 15 AS bin_low, s.lo + (r.b + 1) * (s.hi - s.lo) / 15 AS bin_high,
       (SELECT count(*) FROM binned x WHERE x.shopping_mall = m.shopping_mall AND x.bin = r.b) AS line_count
FROM (SELECT DISTINCT shopping_mall FROM known) m, range(0, 15) r(b), span s
