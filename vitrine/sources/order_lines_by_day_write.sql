SELECT dr.receiptId, dr.productId, dr.quantity, rc.timeOrder,
       CAST(rc.timeOrder AS DATE) AS order_day
FROM detailreceipt dr LEFT JOIN receipt rc ON rc.id = dr.receiptId
