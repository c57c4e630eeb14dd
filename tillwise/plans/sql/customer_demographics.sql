SELECT customer_id, min(age) AS age, min(gender) AS gender, min(age_group) AS age_group
FROM enriched_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
