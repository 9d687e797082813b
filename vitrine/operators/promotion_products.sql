-- Cards of every promotion's linked products, written as the shop writes it:
-- links joined to products, variants, (optionally one size of) stock rows and
-- that promotion when it runs, then grouped.
WITH variant_count AS (
  SELECT productId, count(*) AS color FROM variation GROUP BY productId
), grouped AS (
  SELECT ps.salesId AS sales_id, p.id, p.name, p.price, p.img AS img_url,
         CAST(sum(s.quantity) AS BIGINT) AS qty, CAST(vc.color AS BIGINT) AS color,
         sp.discount AS d
  FROM productsales ps
  JOIN product p ON p.id = ps.productId
  JOIN variation v ON v.productId = p.id
  JOIN size_stock s ON s.variantId = v.id AND ($size IS NULL OR s.size = $size)
  LEFT JOIN variant_count vc ON vc.productId = p.id
  LEFT JOIN salespromotion sp ON sp.id = ps.salesId
        AND sp.timeStart <= $as_of AND sp.timeEnd >= $as_of
  WHERE ps.salesId IS NOT NULL
    AND ($cateId IS NULL OR p.categoryId IN
         (SELECT id FROM category WHERE id = $cateId OR parentsId = $cateId))
  GROUP BY ps.salesId, p.id, p.name, p.price, p.img, vc.color, sp.discount
)
SELECT sales_id, CAST(row_number() OVER (PARTITION BY sales_id ORDER BY id DESC) AS INTEGER)
         AS position,
       id, name, price, img_url, qty, color, d IS NOT NULL AS promoted,
       CAST(coalesce(d, 0) AS INTEGER) AS discount,
       CAST(CASE WHEN d IS NULL OR price IS NULL THEN 0
                 ELSE (100 - d) * price * 0.01 END AS DECIMAL(16,4)) AS salePrice
FROM grouped
