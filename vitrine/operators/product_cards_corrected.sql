-- One card per listable product at its best running discount; stock summed
-- over the product's stock rows only.
WITH best AS (
  SELECT ps.productId, max(sp.discount) AS d
  FROM productsales ps JOIN salespromotion sp ON sp.id = ps.salesId
  WHERE sp.timeStart <= $as_of AND sp.timeEnd >= $as_of AND sp.discount IS NOT NULL
  GROUP BY ps.productId
), stock AS (
  SELECT v.productId, sum(s.quantity) AS qty
  FROM variation v JOIN size_stock s ON s.variantId = v.id
  GROUP BY v.productId
), variant_count AS (
  SELECT productId, count(*) AS color FROM variation GROUP BY productId
)
SELECT p.id, p.name, p.price, p.img AS img_url,
       CAST(st.qty AS BIGINT) AS qty,
       CAST(vc.color AS BIGINT) AS color,
       b.d IS NOT NULL AS promoted,
       CAST(coalesce(b.d, 0) AS INTEGER) AS discount,
       CAST(CASE WHEN b.d IS NULL OR p.price IS NULL THEN 0
                 ELSE (100 - b.d) * p.price * 0.01 END AS DECIMAL(16,4)) AS salePrice
FROM product p
JOIN stock st ON st.productId = p.id
JOIN variant_count vc ON vc.productId = p.id
LEFT JOIN best b ON b.productId = p.id
