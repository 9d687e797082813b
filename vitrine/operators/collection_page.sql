-- Per collection id: header when visible, the total and one page of 8.
WITH links AS (
  SELECT collectionId, productId, count(*) AS k FROM productcollection
  WHERE collectionId IS NOT NULL AND productId IS NOT NULL
  GROUP BY collectionId, productId
), listed AS (
  SELECT l.collectionId AS collection_id,
         row_number() OVER (PARTITION BY l.collectionId ORDER BY c.id DESC, c.discount DESC,
              c.salePrice DESC, c.promoted DESC) AS position,
         c.id, c.name, c.price, c.img_url, CAST(c.qty * l.k AS BIGINT) AS qty, c.color,
         c.promoted, c.discount, c.salePrice
  FROM links l JOIN $product_cards c ON c.id = l.productId
), ids AS (
  SELECT id AS collection_id FROM collections
  UNION SELECT collectionId FROM productcollection WHERE collectionId IS NOT NULL
)
SELECT i.collection_id, h.name, h.mobileBanner, h.pcBanner,
       CAST((SELECT count(*) FROM listed x WHERE x.collection_id = i.collection_id) AS BIGINT)
         AS total,
       coalesce((SELECT list(struct_pack(id := x.id, name := x.name, price := x.price,
                                         img_url := x.img_url, qty := x.qty, color := x.color,
                                         promoted := x.promoted, discount := x.discount,
                                         salePrice := x.salePrice) ORDER BY x.position)
                 FROM listed x WHERE x.collection_id = i.collection_id
                   AND x.position > $start AND x.position <= $start + 8), []) AS products
FROM ids i LEFT JOIN collections h ON h.id = i.collection_id AND h.visible = 1
