SELECT CAST(row_number() OVER (ORDER BY confidence DESC, lift DESC, array_to_string(antecedents, ', '),
                                        array_to_string(consequents, ', ')) AS INTEGER) AS rank, *
FROM ({{strong_rules}})
ORDER BY rank LIMIT 20
