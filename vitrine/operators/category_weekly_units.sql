SELECT m.scope_id, CAST(date_trunc('week', rc.timeOrder) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(dr.quantity), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT dr.productId) AS BIGINT) AS products
FROM detailreceipt dr
JOIN receipt rc ON rc.id = dr.receiptId
JOIN product p ON p.id = dr.productId
JOIN $category_scope_members m ON m.category_id = p.categoryId
WHERE rc.timeOrder IS NOT NULL
GROUP BY 1, 2
