-- Detail documents: priced header (NULL without a variant row), variants
-- with a known colour and stock rows, each with its sizes and images.
WITH best AS (
  SELECT ps.productId, max(sp.discount) AS d
  FROM productsales ps JOIN salespromotion sp ON sp.id = ps.salesId
  WHERE sp.timeStart <= $as_of AND sp.timeEnd >= $as_of AND sp.discount IS NOT NULL
  GROUP BY ps.productId
), sizes AS (
  SELECT variantId, sum(quantity) AS qty,
         list(struct_pack(size := size, quantity := quantity)
              ORDER BY size ASC NULLS FIRST, quantity ASC NULLS FIRST) AS sizes
  FROM size_stock GROUP BY variantId
), images AS (
  SELECT variantId, list(struct_pack(id := id, url := url) ORDER BY id) AS images
  FROM variant_image GROUP BY variantId
), variants AS (
  SELECT v.productId,
         list(struct_pack(id := v.id, thumbnail := v.thumbnail, name := c.name,
                          qty := CAST(s.qty AS BIGINT), sizes := s.sizes,
                          images := coalesce(i.images, [])) ORDER BY v.id) AS variants
  FROM variation v
  JOIN color c ON c.id = v.colorId
  JOIN sizes s ON s.variantId = v.id
  LEFT JOIN images i ON i.variantId = v.id
  GROUP BY v.productId
), has_variant AS (
  SELECT DISTINCT productId FROM variation
)
SELECT p.id,
       CASE WHEN h.productId IS NOT NULL THEN p.name END AS name,
       CASE WHEN h.productId IS NOT NULL THEN p.img END AS img_url,
       CASE WHEN h.productId IS NOT NULL THEN p.price END AS price,
       CASE WHEN h.productId IS NOT NULL THEN CAST(coalesce(b.d, 0) AS INTEGER) END AS discount,
       CASE WHEN h.productId IS NOT NULL THEN
         CAST(CASE WHEN b.d IS NULL OR p.price IS NULL THEN 0
                   ELSE (100 - b.d) * p.price * 0.01 END AS DECIMAL(16,4)) END AS salePrice,
       CASE WHEN h.productId IS NOT NULL THEN p.description END AS description,
       CASE WHEN h.productId IS NOT NULL THEN p.categoryId END AS categoryId,
       coalesce(vs.variants, []) AS variants
FROM product p
LEFT JOIN has_variant h ON h.productId = p.id
LEFT JOIN best b ON b.productId = p.id
LEFT JOIN variants vs ON vs.productId = p.id
