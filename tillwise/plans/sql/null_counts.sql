SELECT 'invoice_feed' AS table_name, column_name, null_count FROM (
    SELECT count(*) - count(invoice_no) AS invoice_no, count(*) - count(customer_id) AS customer_id,
           count(*) - count(product_id_list) AS product_id_list, count(*) - count(invoice_date) AS invoice_date,
           count(*) - count(shopping_mall) AS shopping_mall, count(*) - count(payment_method) AS payment_method,
           count(*) - count(received_at) AS received_at
    FROM invoice_feed
) UNPIVOT (null_count FOR column_name IN (invoice_no, customer_id, product_id_list, invoice_date,
                                           shopping_mall, payment_method, received_at))
UNION ALL
SELECT 'shopper_register', column_name, null_count FROM (
    SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(gender) AS gender,
           count(*) - count(age) AS age
    FROM shopper_register
) UNPIVOT (null_count FOR column_name IN (customer_id, gender, age))
UNION ALL
SELECT 'catalog_products', column_name, null_count FROM (
    SELECT count(*) - count(product_id) AS product_id, count(*) - count(category) AS category,
           count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price
    FROM catalog_products
) UNPIVOT (null_count FOR column_name IN (product_id, category, price))
