WITH per_variant AS (
  SELECT v.productId,
         (SELECT count(*) FROM size_stock s WHERE s.variantId = v.id) AS n_rows,
         (SELECT sum(quantity) FROM size_stock s WHERE s.variantId = v.id) AS qty
  FROM variation v
), per_product AS (
  SELECT productId, sum(n_rows) AS n_rows, sum(qty) AS qty FROM per_variant GROUP BY productId
), rated AS (
  SELECT p.id, p.categoryId,
         CASE WHEN pp.productId IS NULL THEN 'no_variant'
              WHEN pp.n_rows = 0 THEN 'no_size_rows'
              WHEN pp.qty IS NULL OR pp.qty <= 0 THEN 'no_stock' END AS status,
         CAST(CASE WHEN pp.n_rows > 0 THEN pp.qty END AS BIGINT) AS qty
  FROM product p LEFT JOIN per_product pp ON pp.productId = p.id
)
SELECT id, categoryId, status, qty FROM rated WHERE status IS NOT NULL
