SELECT (SELECT count(*) FROM ({{frequent_itemsets}})) AS itemsets,
       (SELECT count(*) FROM ({{association_rules}})) AS rules,
       (SELECT count(*) FROM ({{strong_rules}})) AS strong_rules
