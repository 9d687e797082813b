-- Weekly best sellers per scope, written as the shop writes it: the global
-- top n joined to stock, links and every category row that satisfies
-- (p.categoryId = c.id AND c.parentsId = scope) OR p.categoryId = scope.
WITH active AS (
  SELECT id, discount FROM salespromotion
  WHERE timeStart <= $as_of AND timeEnd >= $as_of
), link AS (
  SELECT ps.productId, a.discount AS d
  FROM productsales ps LEFT JOIN active a ON a.id = ps.salesId
  WHERE ps.productId IS NOT NULL
), variant_count AS (
  SELECT productId, count(*) AS color FROM variation GROUP BY productId
), units AS (
  SELECT dr.productId, CAST(sum(dr.quantity) AS BIGINT) AS units
  FROM detailreceipt dr JOIN receipt rc ON rc.id = dr.receiptId
  WHERE rc.timeOrder >= $as_of - INTERVAL 7 DAY
  GROUP BY dr.productId
), winners AS (
  SELECT productId, units FROM units
  ORDER BY units DESC NULLS FIRST, productId DESC NULLS LAST LIMIT $n
), scopes AS (
  SELECT 0 AS scope_id UNION SELECT id FROM category
), grouped AS (
  SELECT sc.scope_id, p.id, p.name, p.price, p.img AS img_url,
         CAST(sum(s.quantity) AS BIGINT) AS qty,
         CAST(vc.color AS BIGINT) AS color, l.d, h.units
  FROM scopes sc
  CROSS JOIN product p
  JOIN winners h ON h.productId = p.id
  JOIN variation v ON v.productId = p.id
  JOIN size_stock s ON s.variantId = v.id
  LEFT JOIN link l ON l.productId = p.id
  LEFT JOIN variant_count vc ON vc.productId = p.id
  JOIN category cate ON (p.categoryId = cate.id AND cate.parentsId = sc.scope_id)
                        OR p.categoryId = sc.scope_id
  GROUP BY sc.scope_id, p.id, p.name, p.price, p.img, vc.color, l.d, h.units
)
SELECT scope_id,
       CAST(row_number() OVER (PARTITION BY scope_id ORDER BY units DESC NULLS FIRST, id DESC,
            coalesce(d, 0) DESC,
            CASE WHEN d IS NULL OR price IS NULL THEN 0 ELSE (100 - d) * price * 0.01 END DESC,
            d IS NOT NULL DESC) AS INTEGER) AS position,
       id, name, price, img_url, qty, color,
       d IS NOT NULL AS promoted,
       CAST(coalesce(d, 0) AS INTEGER) AS discount,
       CAST(CASE WHEN d IS NULL OR price IS NULL THEN 0
                 ELSE (100 - d) * price * 0.01 END AS DECIMAL(16,4)) AS salePrice,
       units
FROM grouped
