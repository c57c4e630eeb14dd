SELECT 'invoice_feed' AS table_name, column_name, data_type, row_count, non_null_count FROM (
    SELECT count(*) AS row_count,
           count(invoice_no) AS invoice_no, count(customer_id) AS customer_id,
           count(product_id_list) AS product_id_list, count(invoice_date) AS invoice_date,
           count(shopping_mall) AS shopping_mall, count(payment_method) AS payment_method,
           count(received_at) AS received_at
    FROM invoice_feed
) UNPIVOT (non_null_count FOR column_name IN (invoice_no, customer_id, product_id_list, invoice_date,
                                               shopping_mall, payment_method, received_at))
JOIN (VALUES ('invoice_no', 'string'), ('customer_id', 'string'), ('product_id_list', 'string'),
             ('invoice_date', 'string'), ('shopping_mall', 'string'), ('payment_method', 'string'),
             ('received_at', 'timestamp')) t(column_name, data_type) USING (column_name)
UNION ALL
SELECT 'shopper_register', column_name, data_type, row_count, non_null_count FROM (
    SELECT count(*) AS row_count, count(customer_id) AS customer_id, count(gender) AS gender, count(age) AS age
    FROM shopper_register
) UNPIVOT (non_null_count FOR column_name IN (customer_id, gender, age))
JOIN (VALUES ('customer_id', 'string'), ('gender', 'string'), ('age', 'int')) t(column_name, data_type)
USING (column_name)
UNION ALL
SELECT 'catalog_products', column_name, data_type, row_count, non_null_count FROM (
    SELECT count(*) AS row_count, count(product_id) AS product_id, count(category) AS category,
           count(price) AS price
    FROM catalog_products
) UNPIVOT (non_null_count FOR column_name IN (product_id, category, price))
JOIN (VALUES ('product_id', 'string'), ('category', 'string'), ('price', 'double')) t(column_name, data_type)
USING (column_name)
