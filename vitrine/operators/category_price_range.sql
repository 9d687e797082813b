WITH scopes AS (SELECT 0 AS scope_id UNION SELECT id FROM category)
SELECT s.scope_id, CAST(count(p.id) AS BIGINT) AS products,
       min(p.price) AS min_price, max(p.price) AS max_price
FROM scopes s
LEFT JOIN $category_scope_members m ON m.scope_id = s.scope_id
LEFT JOIN product p ON p.categoryId = m.category_id
GROUP BY s.scope_id
