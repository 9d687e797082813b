-- Cards whose lower-cased name contains the lower-cased pattern ('%' and '_'
-- wildcards, backslash literal); capped at n only for an empty pattern.
SELECT CAST(row_number() OVER (ORDER BY c.id DESC, c.discount DESC, c.salePrice DESC,
                                        c.promoted DESC) AS INTEGER) AS position,
       c.id, c.name, c.price, c.img_url, c.qty, c.color, c.promoted, c.discount, c.salePrice
FROM $product_cards c
WHERE lower(c.name) LIKE '%' || lower($pattern) || '%'
QUALIFY $pattern <> '' OR position <= $n
