-- Units per product from receipts since a week before as_of (no upper bound).
WITH units AS (
  SELECT dr.productId, CAST(sum(dr.quantity) AS BIGINT) AS units
  FROM detailreceipt dr JOIN receipt rc ON rc.id = dr.receiptId
  WHERE rc.timeOrder >= $as_of - INTERVAL 7 DAY
  GROUP BY dr.productId
)
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS FIRST, productId DESC NULLS LAST)
            AS INTEGER) AS position, productId, units
FROM units
QUALIFY position <= $n
