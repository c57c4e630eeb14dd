-- Shared first steps, in DuckDB SQL: distinct feed rows with valid dates,
-- one line per product token, catalogue and shopper attributes, and the
-- derived analysis columns.
WITH feed_rows AS (
    SELECT DISTINCT invoice_no, customer_id, product_id_list, invoice_date,
           shopping_mall, payment_method, received_at
    FROM invoice_feed
),
valid_rows AS (
    SELECT * REPLACE (CAST(try_strptime(invoice_date, '%d/%m/%Y') AS DATE) AS invoice_date)
    FROM feed_rows
    WHERE invoice_date IS NULL
       OR (regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           AND try_strptime(invoice_date, '%d/%m/%Y') IS NOT NULL)
),
shoppers AS (
    SELECT customer_id, min(gender) AS gender, min(age) AS age
    FROM shopper_register
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
split_rows AS (
    SELECT *, coalesce(string_split(product_id_list, ','), [NULL::VARCHAR]) AS toks
    FROM valid_rows
),
tokens AS (
    SELECT * EXCLUDE (toks, product_id_list),
           unnest(toks) AS tok,
           unnest(range(1, len(toks) + 1)) AS pos
    FROM split_rows
),
line_items AS (
    SELECT t.invoice_no,
           CAST(t.pos AS INTEGER) AS line_no,
           t.customer_id,
           t.invoice_date,
           t.shopping_mall,
           t.payment_method,
           t.received_at,
           regexp_replace(t.tok, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS product_id,
           c.category,
           CAST(c.price AS DECIMAL(18, 2)) AS price,
           s.gender,
           s.age
    FROM tokens t
    LEFT JOIN catalog_products c
           ON c.product_id = regexp_replace(t.tok, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')
    LEFT JOIN shoppers s ON s.customer_id = t.customer_id
),
enriched_lines AS (
    SELECT *,
           1 AS quantity,
           CAST(price AS DECIMAL(18, 2)) AS line_amount,
           CAST(year(invoice_date) AS INTEGER) AS year,
           strftime(invoice_date, '%Y-%m') AS month,
           dayname(invoice_date) AS weekday,
           CASE WHEN age > 0 AND age <= 18 THEN '<=18'
                WHEN age > 18 AND age <= 30 THEN '19-30'
                WHEN age > 30 AND age <= 45 THEN '31-45'
                WHEN age > 45 AND age <= 60 THEN '46-60'
                WHEN age > 60 AND age <= 100 THEN '60+'
           END AS age_group
    FROM line_items
)
