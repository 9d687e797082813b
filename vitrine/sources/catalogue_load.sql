-- Rows of id-keyed tables are kept when their id is set and unique.
SELECT 'category' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM category WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM category WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_rejected
FROM category
UNION ALL
SELECT 'color' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM color WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM color WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_rejected
FROM color
UNION ALL
SELECT 'salespromotion' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM salespromotion WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM salespromotion WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_rejected
FROM salespromotion
UNION ALL
SELECT 'collections' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM collections WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM collections WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_rejected
FROM collections
UNION ALL
SELECT 'product' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM product WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM product WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_rejected
FROM product
UNION ALL
SELECT 'variation' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM variation WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM variation WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_rejected
FROM variation
UNION ALL
SELECT 'size_stock' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) AS BIGINT) AS rows_rejected
FROM size_stock
UNION ALL
SELECT 'variant_image' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM variant_image WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM variant_image WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_rejected
FROM variant_image
UNION ALL
SELECT 'productsales' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) AS BIGINT) AS rows_rejected
FROM productsales
UNION ALL
SELECT 'productcollection' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) AS BIGINT) AS rows_rejected
FROM productcollection
UNION ALL
SELECT 'receipt' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM receipt WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM receipt WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS BIGINT) AS rows_rejected
FROM receipt
UNION ALL
SELECT 'detailreceipt' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) AS BIGINT) AS rows_rejected
FROM detailreceipt
