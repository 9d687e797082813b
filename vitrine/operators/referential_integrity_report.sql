-- One block per reference between the tables.
SELECT 'product.categoryId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE categoryId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE categoryId IS NOT NULL AND categoryId NOT IN (SELECT id FROM category)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT categoryId) FILTER (WHERE categoryId IS NOT NULL AND categoryId NOT IN (SELECT id FROM category)) AS BIGINT) AS orphan_values
FROM product
UNION ALL
SELECT 'category.parentsId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE parentsId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE parentsId IS NOT NULL AND parentsId NOT IN (SELECT id FROM category) AND parentsId <> 0) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT parentsId) FILTER (WHERE parentsId IS NOT NULL AND parentsId NOT IN (SELECT id FROM category) AND parentsId <> 0) AS BIGINT) AS orphan_values
FROM category
UNION ALL
SELECT 'variation.productId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE productId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE productId IS NOT NULL AND productId NOT IN (SELECT id FROM product)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT productId) FILTER (WHERE productId IS NOT NULL AND productId NOT IN (SELECT id FROM product)) AS BIGINT) AS orphan_values
FROM variation
UNION ALL
SELECT 'variation.colorId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE colorId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE colorId IS NOT NULL AND colorId NOT IN (SELECT id FROM color)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT colorId) FILTER (WHERE colorId IS NOT NULL AND colorId NOT IN (SELECT id FROM color)) AS BIGINT) AS orphan_values
FROM variation
UNION ALL
SELECT 'size_stock.variantId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE variantId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE variantId IS NOT NULL AND variantId NOT IN (SELECT id FROM variation)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT variantId) FILTER (WHERE variantId IS NOT NULL AND variantId NOT IN (SELECT id FROM variation)) AS BIGINT) AS orphan_values
FROM size_stock
UNION ALL
SELECT 'variant_image.variantId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE variantId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE variantId IS NOT NULL AND variantId NOT IN (SELECT id FROM variation)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT variantId) FILTER (WHERE variantId IS NOT NULL AND variantId NOT IN (SELECT id FROM variation)) AS BIGINT) AS orphan_values
FROM variant_image
UNION ALL
SELECT 'productsales.productId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE productId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE productId IS NOT NULL AND productId NOT IN (SELECT id FROM product)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT productId) FILTER (WHERE productId IS NOT NULL AND productId NOT IN (SELECT id FROM product)) AS BIGINT) AS orphan_values
FROM productsales
UNION ALL
SELECT 'productsales.salesId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE salesId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE salesId IS NOT NULL AND salesId NOT IN (SELECT id FROM salespromotion)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT salesId) FILTER (WHERE salesId IS NOT NULL AND salesId NOT IN (SELECT id FROM salespromotion)) AS BIGINT) AS orphan_values
FROM productsales
UNION ALL
SELECT 'productcollection.productId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE productId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE productId IS NOT NULL AND productId NOT IN (SELECT id FROM product)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT productId) FILTER (WHERE productId IS NOT NULL AND productId NOT IN (SELECT id FROM product)) AS BIGINT) AS orphan_values
FROM productcollection
UNION ALL
SELECT 'productcollection.collectionId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE collectionId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE collectionId IS NOT NULL AND collectionId NOT IN (SELECT id FROM collections)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT collectionId) FILTER (WHERE collectionId IS NOT NULL AND collectionId NOT IN (SELECT id FROM collections)) AS BIGINT) AS orphan_values
FROM productcollection
UNION ALL
SELECT 'detailreceipt.receiptId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE receiptId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE receiptId IS NOT NULL AND receiptId NOT IN (SELECT id FROM receipt)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT receiptId) FILTER (WHERE receiptId IS NOT NULL AND receiptId NOT IN (SELECT id FROM receipt)) AS BIGINT) AS orphan_values
FROM detailreceipt
UNION ALL
SELECT 'detailreceipt.productId' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE productId IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE productId IS NOT NULL AND productId NOT IN (SELECT id FROM product)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT productId) FILTER (WHERE productId IS NOT NULL AND productId NOT IN (SELECT id FROM product)) AS BIGINT) AS orphan_values
FROM detailreceipt
