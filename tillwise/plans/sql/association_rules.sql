SELECT * FROM ({{rule_candidates}}) WHERE lift >= 1.0
