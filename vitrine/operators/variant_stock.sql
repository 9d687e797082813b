SELECT v.id AS variant_id, v.productId, v.colorId, c.name AS color_name,
       CAST((SELECT count(*) FROM size_stock s WHERE s.variantId = v.id) AS BIGINT) AS size_rows,
       CAST((SELECT sum(quantity) FROM size_stock s WHERE s.variantId = v.id) AS BIGINT) AS qty
FROM variation v LEFT JOIN color c ON c.id = v.colorId
