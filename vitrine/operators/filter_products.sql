-- Filter page written as the shop writes it: the colour list in the variant
-- join, the size list as a second, outer join to stock rows (which removes
-- nothing and multiplies), all stock summed after every join.
WITH active AS (
  SELECT id, discount FROM salespromotion
  WHERE timeStart <= $as_of AND timeEnd >= $as_of
), link AS (
  SELECT ps.productId, a.discount AS d
  FROM productsales ps LEFT JOIN active a ON a.id = ps.salesId
  WHERE ps.productId IS NOT NULL
), variant_count AS (
  SELECT productId, count(*) AS color FROM variation GROUP BY productId
), scope AS (
  SELECT id FROM category WHERE id = $cateId OR parentsId = $cateId
), grouped AS (
  SELECT p.id, p.name, p.price, p.img AS img_url, CAST(sum(s.quantity) AS BIGINT) AS qty,
         CAST(vc.color AS BIGINT) AS color, l.d
  FROM product p
  JOIN variation v ON v.productId = p.id
                  AND (len($colors) = 0 OR list_contains($colors, v.colorId))
  LEFT JOIN size_stock sz ON len($sizes) > 0 AND sz.variantId = v.id
                         AND list_contains($sizes, sz.size)
  JOIN size_stock s ON s.variantId = v.id
  LEFT JOIN link l ON l.productId = p.id
  LEFT JOIN variant_count vc ON vc.productId = p.id
  WHERE p.categoryId IN (SELECT id FROM scope)
    AND ($price_min IS NULL OR p.price >= $price_min)
    AND ($price_max IS NULL OR p.price <= $price_max)
  GROUP BY p.id, p.name, p.price, p.img, vc.color, l.d
), card AS (
  SELECT id, name, price, img_url, qty, color, d IS NOT NULL AS promoted,
         CAST(coalesce(d, 0) AS INTEGER) AS discount,
         CAST(CASE WHEN d IS NULL OR price IS NULL THEN 0
                   ELSE (100 - d) * price * 0.01 END AS DECIMAL(16,4)) AS salePrice
  FROM grouped
), ordered AS (
  SELECT *, row_number() OVER (
    ORDER BY CASE WHEN $sort = 'desc' THEN -price ELSE price END ASC NULLS FIRST,
             id DESC, discount DESC, salePrice DESC, promoted DESC) AS rn
  FROM card
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM card) AS total,
       coalesce((SELECT list(struct_pack(id := id, name := name, price := price,
                                         img_url := img_url, qty := qty, color := color,
                                         promoted := promoted, discount := discount,
                                         salePrice := salePrice) ORDER BY rn)
                 FROM ordered WHERE rn > $start AND rn <= $start + $limit), []) AS products
