SELECT v.productId, v.colorId, c.name AS color_name, s.size,
       CAST(count(DISTINCT v.id) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS stock_rows,
       CAST(sum(s.quantity) AS BIGINT) AS qty
FROM variation v
JOIN size_stock s ON s.variantId = v.id
LEFT JOIN color c ON c.id = v.colorId
WHERE v.productId IS NOT NULL
GROUP BY v.productId, v.colorId, c.name, s.size
