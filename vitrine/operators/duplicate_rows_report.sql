-- One block per table.
SELECT 'category' AS table_name,
       CAST((SELECT count(*) FROM category) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM category)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM category GROUP BY id HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM category GROUP BY id
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'color' AS table_name,
       CAST((SELECT count(*) FROM color) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM color)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM color GROUP BY id HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM color GROUP BY id
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'salespromotion' AS table_name,
       CAST((SELECT count(*) FROM salespromotion) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM salespromotion)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM salespromotion GROUP BY id HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM salespromotion GROUP BY id
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'collections' AS table_name,
       CAST((SELECT count(*) FROM collections) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM collections)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM collections GROUP BY id HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM collections GROUP BY id
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'product' AS table_name,
       CAST((SELECT count(*) FROM product) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM product)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM product GROUP BY id HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product GROUP BY id
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'variation' AS table_name,
       CAST((SELECT count(*) FROM variation) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM variation)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM variation GROUP BY id HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM variation GROUP BY id
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'size_stock' AS table_name,
       CAST((SELECT count(*) FROM size_stock) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM size_stock)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT variantId, size FROM size_stock GROUP BY variantId, size HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM size_stock GROUP BY variantId, size
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'variant_image' AS table_name,
       CAST((SELECT count(*) FROM variant_image) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM variant_image)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM variant_image GROUP BY id HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM variant_image GROUP BY id
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'productsales' AS table_name,
       CAST((SELECT count(*) FROM productsales) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM productsales)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT productId, salesId FROM productsales GROUP BY productId, salesId HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM productsales GROUP BY productId, salesId
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'productcollection' AS table_name,
       CAST((SELECT count(*) FROM productcollection) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM productcollection)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT collectionId, productId FROM productcollection GROUP BY collectionId, productId HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM productcollection GROUP BY collectionId, productId
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'receipt' AS table_name,
       CAST((SELECT count(*) FROM receipt) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM receipt)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM receipt GROUP BY id HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM receipt GROUP BY id
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
UNION ALL
SELECT 'detailreceipt' AS table_name,
       CAST((SELECT count(*) FROM detailreceipt) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM detailreceipt)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT receiptId, productId FROM detailreceipt GROUP BY receiptId, productId HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM detailreceipt GROUP BY receiptId, productId
            HAVING count(*) > 1)) AS BIGINT) AS rows_on_repeated_keys
