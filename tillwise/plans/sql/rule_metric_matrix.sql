SELECT * FROM ({{rule_labels}}) WHERE rank <= 10
