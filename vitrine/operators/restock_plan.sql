WITH sold AS (
  SELECT d.productId AS id, sum(d.quantity) AS units
  FROM detailreceipt d JOIN receipt r ON r.id = d.receiptId
  WHERE r.timeOrder < $as_of AND r.timeOrder >= $as_of - INTERVAL 84 DAY GROUP BY 1
), stock AS (
  SELECT v.productId AS id, sum(s.quantity) AS qty
  FROM variation v JOIN size_stock s ON s.variantId = v.id GROUP BY 1
), plan AS (
  SELECT p.id, greatest(coalesce(CAST(units AS DOUBLE) / 12, 0), 0) AS units_forecast,
         CAST(coalesce(qty, 0) AS BIGINT) AS qty
  FROM product p LEFT JOIN sold USING (id) LEFT JOIN stock USING (id)
)
SELECT *, greatest(units_forecast - qty, 0) AS shortfall FROM plan
