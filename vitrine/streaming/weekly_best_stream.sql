-- Each counted line falls in the seven windows [D, D + 7 days) starting on
-- the six midnights before its day and on its own.
WITH l AS (
  SELECT CAST(rc.timeOrder AS DATE) AS day, dr.productId, dr.quantity
  FROM detailreceipt dr JOIN receipt rc ON rc.id = dr.receiptId
  WHERE rc.timeOrder IS NOT NULL AND dr.productId IS NOT NULL
), w AS (
  SELECT day - CAST(k AS INTEGER) AS ws, productId, quantity FROM l, range(0, 7) t(k)
), u AS (
  SELECT ws, productId, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM w GROUP BY 1, 2
)
SELECT CAST(ws AS TIMESTAMP) AS window_start, CAST(ws AS TIMESTAMP) + INTERVAL 7 DAY AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY units DESC, productId DESC) AS INTEGER)
         AS position,
       productId, units
FROM u
QUALIFY position <= $n
