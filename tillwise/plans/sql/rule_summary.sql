SELECT count(*) AS rules, avg(confidence) AS mean_confidence, avg(lift) AS mean_lift, max(lift) AS max_lift
FROM ({{strong_rules}})
