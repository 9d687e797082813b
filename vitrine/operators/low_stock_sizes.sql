SELECT m.scope_id, v.productId, v.colorId, any_value(c.name) AS color_name, s.size,
       CAST(sum(s.quantity) AS BIGINT) AS qty
FROM product p
JOIN $category_scope_members m ON m.category_id = p.categoryId
JOIN variation v ON v.productId = p.id
JOIN size_stock s ON s.variantId = v.id
LEFT JOIN color c ON c.id = v.colorId
GROUP BY m.scope_id, v.productId, v.colorId, s.size
HAVING sum(s.quantity) BETWEEN 1 AND $max_units
