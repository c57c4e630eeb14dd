SELECT rank, array_to_string(antecedents, ', ') || ' → ' || array_to_string(consequents, ', ') AS label,
       support, confidence, lift
FROM ({{top_strong_rules}}) WHERE rank <= 15
