SELECT invoice_no, line_no, received_at, age FROM enriched_lines WHERE shopping_mall = 'HBR' AND age IS NOT NULL
