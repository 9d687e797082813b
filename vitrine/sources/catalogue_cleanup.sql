WITH merged AS (
  SELECT id, CASE WHEN name IS NULL THEN id ELSE min(id) OVER (PARTITION BY lower(trim(name, ' '))) END AS kept FROM color
), kept_variation AS (
  SELECT v.id, v.colorId, m.kept FROM variation v LEFT JOIN merged m ON m.id = v.colorId
  WHERE v.productId IN (SELECT id FROM product)
), counted AS (
  SELECT 'category' AS table_name, count(*) AS rows_read, count(*) AS rows_kept,
         count(*) FILTER (WHERE parentsId <> 0 AND parentsId NOT IN (SELECT id FROM category)) AS rows_changed FROM category
  UNION ALL SELECT 'color', count(*), count(*) FILTER (WHERE id = kept), 0 FROM merged
  UNION ALL SELECT 'salespromotion', count(*), count(*), 0 FROM salespromotion
  UNION ALL SELECT 'collections', count(*), count(*), 0 FROM collections
  UNION ALL SELECT 'product', count(*), count(*), count(*) FILTER (WHERE categoryId NOT IN (SELECT id FROM category)) FROM product
  UNION ALL SELECT 'variation', (SELECT count(*) FROM variation), count(*), count(*) FILTER (WHERE colorId IS DISTINCT FROM kept)
            FROM kept_variation
  UNION ALL SELECT 'size_stock', count(*), count(*) FILTER (WHERE variantId IN (SELECT id FROM kept_variation)), 0 FROM size_stock
  UNION ALL SELECT 'variant_image', count(*), count(*) FILTER (WHERE variantId IN (SELECT id FROM kept_variation)), 0 FROM variant_image
  UNION ALL SELECT 'productsales', (SELECT count(*) FROM productsales), count(*), 0 FROM (
              SELECT DISTINCT * FROM productsales WHERE productId IN (SELECT id FROM product) AND salesId IN (SELECT id FROM salespromotion))
  UNION ALL SELECT 'productcollection', (SELECT count(*) FROM productcollection), count(*), 0 FROM (
              SELECT DISTINCT * FROM productcollection
              WHERE productId IN (SELECT id FROM product) AND collectionId IN (SELECT id FROM collections))
)
SELECT table_name, rows_read, rows_read - rows_kept AS rows_removed, rows_kept, rows_changed FROM counted
