SELECT m.scope_id, s.size, CAST(count(*) AS BIGINT) AS stock_rows,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS qty
FROM $category_scope_members m
JOIN product p ON p.categoryId = m.category_id
JOIN variation v ON v.productId = p.id
JOIN size_stock s ON s.variantId = v.id
WHERE s.size IS NOT NULL
GROUP BY m.scope_id, s.size
