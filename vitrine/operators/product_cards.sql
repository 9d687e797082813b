-- Product cards: products joined to variants, stock rows and promotion links,
-- then grouped, so every fan-out multiplies the summed stock.
WITH active AS (
  SELECT id, discount FROM salespromotion
  WHERE timeStart <= $as_of AND timeEnd >= $as_of
), link AS (
  SELECT ps.productId, a.discount AS d
  FROM productsales ps LEFT JOIN active a ON a.id = ps.salesId
  WHERE ps.productId IS NOT NULL
), variant_count AS (
  SELECT productId, count(*) AS color FROM variation GROUP BY productId
)
SELECT p.id, p.name, p.price, p.img AS img_url,
       CAST(sum(s.quantity) AS BIGINT) AS qty,
       CAST(vc.color AS BIGINT) AS color,
       l.d IS NOT NULL AS promoted,
       CAST(coalesce(l.d, 0) AS INTEGER) AS discount,
       CAST(CASE WHEN l.d IS NULL OR p.price IS NULL THEN 0
                 ELSE (100 - l.d) * p.price * 0.01 END AS DECIMAL(16,4)) AS salePrice
FROM product p
JOIN variation v ON v.productId = p.id
JOIN size_stock s ON s.variantId = v.id
LEFT JOIN link l ON l.productId = p.id
LEFT JOIN variant_count vc ON vc.productId = p.id
GROUP BY p.id, p.name, p.price, p.img, vc.color, l.d
