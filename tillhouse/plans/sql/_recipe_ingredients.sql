SELECT DISTINCT product_type_id, lower(trim(entry, ' ')) AS ingredient
FROM (SELECT product_type_id, unnest(string_split(ingredients, ',')) AS entry FROM product_types)
WHERE trim(entry, ' ') <> ''
