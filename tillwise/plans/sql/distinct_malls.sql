SELECT DISTINCT shopping_mall FROM enriched_lines WHERE shopping_mall IS NOT NULL
