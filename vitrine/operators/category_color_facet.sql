SELECT m.scope_id, c.id AS color_id, c.name, CAST(count(DISTINCT p.id) AS BIGINT) AS products
FROM $category_scope_members m
JOIN product p ON p.categoryId = m.category_id
JOIN variation v ON v.productId = p.id
JOIN color c ON c.id = v.colorId
GROUP BY m.scope_id, c.id, c.name
