SELECT * FROM enriched_lines
