WITH tokens AS (
    SELECT regexp_replace(unnest(string_split(product_id_list, ',')),
                          '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS product_id
    FROM (SELECT DISTINCT * FROM invoice_feed)
),
feed AS (
    SELECT count(*) AS rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_feed)) AS exact_repeats,
           count(*) FILTER (WHERE invoice_date IS NOT NULL AND NOT coalesce(
               regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND try_strptime(invoice_date, '%d/%m/%Y') IS NOT NULL, false)) AS bad_invoice_date,
           count(*) FILTER (WHERE invoice_date IS NULL) AS null_invoice_date,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
                            (SELECT customer_id FROM shopper_register WHERE customer_id IS NOT NULL))
               AS unknown_customer_id,
           count(*) FILTER (WHERE product_id_list IS NULL) AS null_product_list,
           (SELECT count(*) FROM tokens WHERE product_id = '') AS empty_tokens,
           (SELECT count(*) FROM tokens WHERE product_id <> ''
                AND product_id NOT IN (SELECT product_id FROM catalog_products)) AS unknown_product_tokens
    FROM invoice_feed
),
register AS (
    SELECT count(*) AS rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shopper_register)) AS exact_repeats,
           (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM shopper_register)
                                  GROUP BY customer_id HAVING count(*) >= 2)) AS conflicting_customer_ids,
           count(*) FILTER (WHERE gender IS NULL) AS null_gender,
           count(*) FILTER (WHERE age IS NULL) AS null_age,
           count(*) FILTER (WHERE age < 1 OR age > 100) AS age_out_of_range
    FROM shopper_register
),
catalog AS (
    SELECT count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS null_price,
           count(*) FILTER (WHERE category IS NULL) AS null_category
    FROM catalog_products
)
SELECT 'invoice_feed' AS table_name, check_name, failing FROM feed
    UNPIVOT (failing FOR check_name IN (rows, exact_repeats, bad_invoice_date, null_invoice_date, null_customer_id,
                                        unknown_customer_id, null_product_list, empty_tokens, unknown_product_tokens))
UNION ALL
SELECT 'shopper_register', check_name, failing FROM register
    UNPIVOT (failing FOR check_name IN (rows, exact_repeats, conflicting_customer_ids, null_gender, null_age,
                                        age_out_of_range))
UNION ALL
SELECT 'catalog_products', check_name, failing FROM catalog
    UNPIVOT (failing FOR check_name IN (rows, null_price, null_category))
