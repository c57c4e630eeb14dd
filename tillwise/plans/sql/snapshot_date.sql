SELECT CAST(max(invoice_date) + INTERVAL 1 DAY AS DATE) AS snapshot_date FROM enriched_lines
