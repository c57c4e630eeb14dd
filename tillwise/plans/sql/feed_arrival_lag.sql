WITH rows AS (
    SELECT DISTINCT * FROM invoice_feed
), dated AS (
    SELECT shopping_mall,
           CAST(date_diff('day', CAST(try_strptime(invoice_date, '%d/%m/%Y') AS DATE),
                          CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS lag_days
    FROM rows
    WHERE shopping_mall IS NOT NULL AND invoice_date IS NOT NULL
      AND regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      AND try_strptime(invoice_date, '%d/%m/%Y') IS NOT NULL
)
SELECT shopping_mall, lag_days, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY shopping_mall) AS share
FROM dated GROUP BY shopping_mall, lag_days
