-- Per scope, listable products ranked by units in the closed week.
WITH best AS (
  SELECT ps.productId, max(sp.discount) AS d
  FROM productsales ps JOIN salespromotion sp ON sp.id = ps.salesId
  WHERE sp.timeStart <= $as_of AND sp.timeEnd >= $as_of AND sp.discount IS NOT NULL
  GROUP BY ps.productId
), stock AS (
  SELECT v.productId, sum(s.quantity) AS qty
  FROM variation v JOIN size_stock s ON s.variantId = v.id GROUP BY v.productId
), variant_count AS (
  SELECT productId, count(*) AS color FROM variation GROUP BY productId
), units AS (
  SELECT dr.productId, CAST(coalesce(sum(dr.quantity), 0) AS BIGINT) AS units
  FROM detailreceipt dr JOIN receipt rc ON rc.id = dr.receiptId
  WHERE rc.timeOrder BETWEEN $as_of - INTERVAL 7 DAY AND $as_of
    AND dr.productId IS NOT NULL
  GROUP BY dr.productId
), member AS (
  SELECT DISTINCT scope_id, category_id FROM (
    SELECT id AS scope_id, id AS category_id FROM category
    UNION ALL SELECT parentsId, id FROM category WHERE parentsId IS NOT NULL) m
  WHERE scope_id = 0 OR scope_id IN (SELECT id FROM category)
), ranked AS (
  SELECT m.scope_id, p.id, p.name, p.price, p.img AS img_url,
         CAST(st.qty AS BIGINT) AS qty, CAST(vc.color AS BIGINT) AS color,
         b.d IS NOT NULL AS promoted, CAST(coalesce(b.d, 0) AS INTEGER) AS discount,
         CAST(CASE WHEN b.d IS NULL OR p.price IS NULL THEN 0
                   ELSE (100 - b.d) * p.price * 0.01 END AS DECIMAL(16,4)) AS salePrice,
         u.units,
         CAST(row_number() OVER (PARTITION BY m.scope_id ORDER BY u.units DESC, p.id DESC)
              AS INTEGER) AS position
  FROM product p
  JOIN member m ON m.category_id = p.categoryId
  JOIN stock st ON st.productId = p.id
  JOIN variant_count vc ON vc.productId = p.id
  JOIN units u ON u.productId = p.id
  LEFT JOIN best b ON b.productId = p.id
)
SELECT scope_id, position, id, name, price, img_url, qty, color, promoted, discount,
       salePrice, units
FROM ranked WHERE position <= $n
