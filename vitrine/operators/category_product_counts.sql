-- Products placed in each scope: the category itself or a direct child.
WITH scopes AS (SELECT 0 AS scope_id UNION SELECT id FROM category)
SELECT s.scope_id,
       CAST((SELECT count(*) FROM product p JOIN category c ON p.categoryId = c.id
             AND (c.parentsId = s.scope_id OR p.categoryId = s.scope_id)) AS BIGINT) AS total
FROM scopes s
