SELECT invoice_no, customer_id, product_id_list, invoice_date, shopping_mall, payment_method, received_at,
       'bad_invoice_date' AS reason
FROM invoice_feed
WHERE invoice_date IS NOT NULL
  AND NOT (regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           AND try_strptime(invoice_date, '%d/%m/%Y') IS NOT NULL)
UNION ALL
SELECT invoice_no, customer_id, product_id_list, invoice_date, shopping_mall, payment_method, received_at,
       'repeat' AS reason
FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no, customer_id, product_id_list, invoice_date,
                                              shopping_mall, payment_method, received_at) AS copy_no
    FROM invoice_feed
    WHERE invoice_date IS NULL
       OR (regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           AND try_strptime(invoice_date, '%d/%m/%Y') IS NOT NULL)
) WHERE copy_no > 1
