WITH months AS (
    SELECT DISTINCT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS as_of FROM invoice_feed WHERE received_at IS NOT NULL
),
known AS (
    SELECT as_of, f.*,
           row_number() OVER (PARTITION BY as_of, invoice_no ORDER BY received_at DESC, product_id_list DESC NULLS LAST,
                              customer_id DESC NULLS LAST, invoice_date DESC NULLS LAST, shopping_mall DESC NULLS LAST,
                              payment_method DESC NULLS LAST) AS age
    FROM months JOIN feed_rows f ON strftime(f.received_at AT TIME ZONE 'UTC', '%Y-%m') <= as_of
),
dated AS (
    SELECT as_of, invoice_no, coalesce(product_id_list, '') AS product_id_list,
           strftime(try_strptime(invoice_date, '%d/%m/%Y'), '%Y-%m') AS month
    FROM known
    WHERE age = 1 AND regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      AND try_strptime(invoice_date, '%d/%m/%Y') IS NOT NULL
),
sold AS (
    SELECT as_of, month, invoice_no,
           regexp_replace(unnest(string_split(product_id_list, ',')), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS product_id
    FROM dated WHERE month <= as_of
),
totals AS (
    SELECT month, as_of, count(DISTINCT invoice_no) AS invoices,
           CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DECIMAL(38, 2)) AS revenue
    FROM sold LEFT JOIN catalog_products USING (product_id) GROUP BY month, as_of
)
SELECT month, as_of, invoices, revenue, revenue - lag(revenue) OVER (PARTITION BY month ORDER BY as_of) AS change
FROM totals
