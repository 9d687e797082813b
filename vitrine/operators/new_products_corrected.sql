-- Newest n listable products per category scope, one card each.
SELECT m.scope_id, CAST(row_number() OVER (PARTITION BY m.scope_id ORDER BY c.id DESC)
         AS INTEGER) AS position,
       c.id, c.name, c.price, c.img_url, c.qty, c.color, c.promoted, c.discount, c.salePrice
FROM $product_cards_corrected c
JOIN product p ON p.id = c.id
JOIN $category_scope_members m ON m.category_id = p.categoryId
QUALIFY position <= $n
