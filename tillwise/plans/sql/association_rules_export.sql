SELECT CAST(row_number() OVER (ORDER BY confidence DESC, lift DESC, array_to_string(antecedents, ', '),
                                        array_to_string(consequents, ', ')) AS INTEGER) AS rank,
       array_to_string(antecedents, ', ') AS antecedents, array_to_string(consequents, ', ') AS consequents,
       support, confidence, lift, leverage, conviction
FROM ({{strong_rules}})
