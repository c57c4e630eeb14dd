WITH sets AS ({{frequent_itemsets}}),
bundle AS (
    SELECT items, length, freq, support FROM sets
    ORDER BY length DESC, freq DESC, array_to_string(items, ', ') LIMIT 1
),
best AS (
    SELECT array_to_string(antecedents, ', ') || ' → ' || array_to_string(consequents, ', ') AS best_rule,
           confidence, lift
    FROM ({{association_rules}})
    WHERE list_sort(list_concat(antecedents, consequents)) = (SELECT items FROM bundle)
    ORDER BY confidence DESC, lift DESC, array_to_string(antecedents, ', '), array_to_string(consequents, ', ')
    LIMIT 1
)
SELECT b.items, b.length, b.freq, b.support, r.best_rule, r.confidence, r.lift
FROM bundle b LEFT JOIN best r ON true
