WITH lines AS (
  $lines
), stocked AS (
  SELECT v.productId AS id, coalesce(sum(s.quantity), 0) AS qty
  FROM variation v JOIN size_stock s ON s.variantId = v.id GROUP BY 1
), sold AS (
  SELECT productId AS id, coalesce(sum(quantity), 0) AS units FROM lines GROUP BY 1
), running AS (
  SELECT productId AS id, timeOrder, sum(quantity) OVER (PARTITION BY productId ORDER BY timeOrder) AS upto
  FROM lines WHERE timeOrder IS NOT NULL
)
SELECT p.id, CAST(coalesce(s.qty, 0) AS BIGINT) AS qty_start, CAST(coalesce(o.units, 0) AS BIGINT) AS units,
       CAST(coalesce(s.qty, 0) - coalesce(o.units, 0) AS BIGINT) AS qty_left,
       (SELECT min(r.timeOrder) FROM running r WHERE r.id = p.id AND s.qty > 0 AND r.upto >= s.qty) AS sold_out_at
FROM product p LEFT JOIN stocked s ON s.id = p.id LEFT JOIN sold o ON o.id = p.id
