SELECT invoice_no, v.customer_id, v.product_id_list, v.invoice_date, v.shopping_mall, v.payment_method,
       v.received_at, versions
FROM (
    SELECT invoice_no, count(*) AS versions,
           arg_max({'customer_id': customer_id, 'product_id_list': product_id_list, 'invoice_date': invoice_date,
                    'shopping_mall': shopping_mall, 'payment_method': payment_method, 'received_at': received_at},
                   [lpad(epoch_us(received_at)::VARCHAR, 20, '0'), coalesce('1' || product_id_list, '0'),
                    coalesce('1' || customer_id, '0'), coalesce('1' || invoice_date, '0'),
                    coalesce('1' || shopping_mall, '0'), coalesce('1' || payment_method, '0')]) AS v
    FROM (SELECT DISTINCT * FROM invoice_feed) GROUP BY invoice_no
)
