WITH sold AS (
  SELECT r.id AS receipt, r.timeOrder, p.categoryId, d.quantity, p.price,
         coalesce((SELECT max(sp.discount) FROM productsales ps JOIN salespromotion sp ON sp.id = ps.salesId
                   WHERE ps.productId = d.productId AND sp.timeStart <= r.timeOrder AND sp.timeEnd >= r.timeOrder), 0) AS off
  FROM detailreceipt d JOIN receipt r ON r.id = d.receiptId LEFT JOIN product p ON p.id = d.productId
  WHERE r.timeOrder IS NOT NULL
)
SELECT CAST(timeOrder AS DATE) AS order_day, categoryId, count(*) AS lines, count(DISTINCT receipt) AS orders,
       count(*) FILTER (WHERE quantity IS NULL OR price IS NULL) AS unvalued_lines,
       CAST(coalesce(sum(quantity) FILTER (WHERE price IS NOT NULL), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * CAST(price AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS list_value,
       CAST(coalesce(sum(quantity * CAST((100 - off) * price * 0.01 AS DECIMAL(16,4))), 0) AS DECIMAL(38,4)) AS revenue
FROM sold GROUP BY ALL
