WITH links AS (
  SELECT DISTINCT salesId, productId FROM productsales
  WHERE salesId IS NOT NULL AND productId IS NOT NULL
), hits AS (
  SELECT l.salesId, dr.receiptId, dr.quantity
  FROM links l
  JOIN salespromotion sp ON sp.id = l.salesId
  JOIN detailreceipt dr ON dr.productId = l.productId
  JOIN receipt rc ON rc.id = dr.receiptId
  WHERE rc.timeOrder BETWEEN sp.timeStart AND sp.timeEnd
)
SELECT sp.id AS sales_id,
       CAST((SELECT count(*) FROM links l WHERE l.salesId = sp.id) AS BIGINT) AS linked_products,
       CAST((SELECT count(*) FROM hits h WHERE h.salesId = sp.id) AS BIGINT) AS lines,
       CAST((SELECT count(DISTINCT receiptId) FROM hits h WHERE h.salesId = sp.id) AS BIGINT)
         AS orders,
       CAST((SELECT coalesce(sum(quantity), 0) FROM hits h WHERE h.salesId = sp.id) AS BIGINT)
         AS units
FROM salespromotion sp
