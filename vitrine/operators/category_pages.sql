-- Per scope: header, card total and the page of 8 by list price from start.
WITH listed AS (
  SELECT m.scope_id, row_number() OVER (PARTITION BY m.scope_id
           ORDER BY CASE WHEN $sort = 'desc' THEN -c.price ELSE c.price END ASC NULLS FIRST,
                    c.id DESC, c.discount DESC, c.salePrice DESC, c.promoted DESC) AS position,
         c.*
  FROM $product_cards c
  JOIN product p ON p.id = c.id
  JOIN $category_scope_members m ON m.category_id = p.categoryId
), scopes AS (
  SELECT 0 AS scope_id UNION SELECT id FROM category
)
SELECT s.scope_id, h.name, h.text,
       CAST((SELECT count(*) FROM listed x WHERE x.scope_id = s.scope_id) AS BIGINT) AS total,
       coalesce((SELECT list(struct_pack(id := x.id, name := x.name, price := x.price,
                                         img_url := x.img_url, qty := x.qty, color := x.color,
                                         promoted := x.promoted, discount := x.discount,
                                         salePrice := x.salePrice) ORDER BY x.position)
                 FROM listed x WHERE x.scope_id = s.scope_id
                   AND x.position > $start AND x.position <= $start + 8), []) AS products
FROM scopes s LEFT JOIN category h ON h.id = s.scope_id
