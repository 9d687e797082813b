-- Full price-sorted listing of every category scope.
SELECT m.scope_id, CAST(row_number() OVER (PARTITION BY m.scope_id
         ORDER BY CASE WHEN $sort = 'desc' THEN -c.price ELSE c.price END ASC NULLS FIRST,
                  c.id DESC, c.discount DESC, c.salePrice DESC, c.promoted DESC) AS INTEGER)
         AS position,
       c.id, c.name, c.price, c.img_url, c.qty, c.color, c.promoted, c.discount, c.salePrice
FROM $product_cards c
JOIN product p ON p.id = c.id
JOIN $category_scope_members m ON m.category_id = p.categoryId
