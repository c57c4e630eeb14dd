SELECT * FROM ({{association_rules}}) WHERE support >= 0.01 AND confidence >= 0.3 AND lift >= 1.2
