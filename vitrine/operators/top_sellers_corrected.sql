-- Units per product from receipts in the closed week [as_of - 7 days, as_of].
WITH units AS (
  SELECT dr.productId, CAST(coalesce(sum(dr.quantity), 0) AS BIGINT) AS units
  FROM detailreceipt dr JOIN receipt rc ON rc.id = dr.receiptId
  WHERE rc.timeOrder BETWEEN $as_of - INTERVAL 7 DAY AND $as_of
    AND dr.productId IS NOT NULL
  GROUP BY dr.productId
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, productId DESC) AS INTEGER) AS position,
       productId, units
FROM units
QUALIFY position <= $n
