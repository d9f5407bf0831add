SELECT product_id, product_type_id, size, price, name, category, ingredients,
       coalesce(contains(lower(ingredients), 'olives'), false)::INT AS flagged
FROM products LEFT JOIN product_types USING (product_type_id)
