SELECT customer_id,
       coalesce(CAST(recency AS DOUBLE), 0) AS recency, coalesce(CAST(frequency AS DOUBLE), 0) AS frequency,
       coalesce(CAST(monetary AS DOUBLE), 0) AS monetary, coalesce(CAST(age AS DOUBLE), 0) AS age,
       coalesce(share_books, 0) AS share_books, coalesce(share_clothing, 0) AS share_clothing,
       coalesce(share_electronics, 0) AS share_electronics, coalesce(share_groceries, 0) AS share_groceries,
       coalesce(share_toys, 0) AS share_toys
FROM ({{customer_features}})
