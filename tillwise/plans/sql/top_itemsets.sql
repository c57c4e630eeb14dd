SELECT CAST(row_number() OVER (ORDER BY freq DESC, length, array_to_string(items, ', ')) AS INTEGER) AS rank,
       items, freq, support, length
FROM ({{frequent_itemsets}}) ORDER BY rank LIMIT 10
