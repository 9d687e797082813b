-- Filter page with one card per product: listed sizes and colours restrict
-- the stock rows that are summed and decide whether a card exists.
WITH best AS (
  SELECT ps.productId, max(sp.discount) AS d
  FROM productsales ps JOIN salespromotion sp ON sp.id = ps.salesId
  WHERE sp.timeStart <= $as_of AND sp.timeEnd >= $as_of AND sp.discount IS NOT NULL
  GROUP BY ps.productId
), variant_count AS (
  SELECT productId, count(*) AS color FROM variation GROUP BY productId
), scope AS (
  SELECT id FROM category WHERE id = $cateId OR parentsId = $cateId
), stock AS (
  SELECT v.productId, sum(s.quantity) AS qty
  FROM variation v JOIN size_stock s ON s.variantId = v.id
  WHERE (len($colors) = 0 OR list_contains($colors, v.colorId))
    AND (len($sizes) = 0 OR list_contains($sizes, s.size))
  GROUP BY v.productId
), card AS (
  SELECT p.id, p.name, p.price, p.img AS img_url, CAST(st.qty AS BIGINT) AS qty,
         CAST(vc.color AS BIGINT) AS color, b.d IS NOT NULL AS promoted,
         CAST(coalesce(b.d, 0) AS INTEGER) AS discount,
         CAST(CASE WHEN b.d IS NULL OR p.price IS NULL THEN 0
                   ELSE (100 - b.d) * p.price * 0.01 END AS DECIMAL(16,4)) AS salePrice
  FROM product p
  JOIN stock st ON st.productId = p.id
  JOIN variant_count vc ON vc.productId = p.id
  LEFT JOIN best b ON b.productId = p.id
  WHERE p.categoryId IN (SELECT id FROM scope)
    AND ($price_min IS NULL OR p.price >= $price_min)
    AND ($price_max IS NULL OR p.price <= $price_max)
), ordered AS (
  SELECT *, row_number() OVER (
    ORDER BY CASE WHEN $sort = 'desc' THEN -price ELSE price END ASC NULLS FIRST,
             id DESC) AS rn
  FROM card
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM card) AS total,
       coalesce((SELECT list(struct_pack(id := id, name := name, price := price,
                                         img_url := img_url, qty := qty, color := color,
                                         promoted := promoted, discount := discount,
                                         salePrice := salePrice) ORDER BY rn)
                 FROM ordered WHERE rn > $start AND rn <= $start + $limit), []) AS products
