SELECT CAST(rc.timeOrder AS DATE) AS order_day, dr.productId,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT dr.receiptId) AS BIGINT) AS orders,
       CAST(coalesce(sum(dr.quantity), 0) AS BIGINT) AS units
FROM detailreceipt dr JOIN receipt rc ON rc.id = dr.receiptId
WHERE rc.timeOrder IS NOT NULL AND dr.productId IS NOT NULL
GROUP BY 1, 2
