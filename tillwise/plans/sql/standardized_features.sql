WITH m AS ({{feature_matrix}})
SELECT customer_id,
       CASE WHEN stddev_pop(recency) OVER () = 0 THEN 0.0 ELSE (recency - avg(recency) OVER ()) / stddev_pop(recency) OVER () END AS recency,
       CASE WHEN stddev_pop(frequency) OVER () = 0 THEN 0.0 ELSE (frequency - avg(frequency) OVER ()) / stddev_pop(frequency) OVER () END AS frequency,
       CASE WHEN stddev_pop(monetary) OVER () = 0 THEN 0.0 ELSE (monetary - avg(monetary) OVER ()) / stddev_pop(monetary) OVER () END AS monetary,
       CASE WHEN stddev_pop(age) OVER () = 0 THEN 0.0 ELSE (age - avg(age) OVER ()) / stddev_pop(age) OVER () END AS age,
       CASE WHEN stddev_pop(share_books) OVER () = 0 THEN 0.0 ELSE (share_books - avg(share_books) OVER ()) / stddev_pop(share_books) OVER () END AS share_books,
       CASE WHEN stddev_pop(share_clothing) OVER () = 0 THEN 0.0 ELSE (share_clothing - avg(share_clothing) OVER ()) / stddev_pop(share_clothing) OVER () END AS share_clothing,
       CASE WHEN stddev_pop(share_electronics) OVER () = 0 THEN 0.0 ELSE (share_electronics - avg(share_electronics) OVER ()) / stddev_pop(share_electronics) OVER () END AS share_electronics,
       CASE WHEN stddev_pop(share_groceries) OVER () = 0 THEN 0.0 ELSE (share_groceries - avg(share_groceries) OVER ()) / stddev_pop(share_groceries) OVER () END AS share_groceries,
       CASE WHEN stddev_pop(share_toys) OVER () = 0 THEN 0.0 ELSE (share_toys - avg(share_toys) OVER ()) / stddev_pop(share_toys) OVER () END AS share_toys
FROM m
