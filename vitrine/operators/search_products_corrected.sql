-- At most n one-per-product cards whose name contains the pattern.
SELECT CAST(row_number() OVER (ORDER BY c.id DESC) AS INTEGER) AS position,
       c.id, c.name, c.price, c.img_url, c.qty, c.color, c.promoted, c.discount, c.salePrice
FROM $product_cards_corrected c
WHERE lower(c.name) LIKE '%' || lower($pattern) || '%'
QUALIFY position <= $n
