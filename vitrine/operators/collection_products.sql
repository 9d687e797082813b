-- Every collection's cards, stock multiplied by repeated links, newest first.
WITH links AS (
  SELECT collectionId, productId, count(*) AS k FROM productcollection
  WHERE collectionId IS NOT NULL AND productId IS NOT NULL
  GROUP BY collectionId, productId
)
SELECT l.collectionId AS collection_id,
       CAST(row_number() OVER (PARTITION BY l.collectionId ORDER BY c.id DESC, c.discount DESC,
            c.salePrice DESC, c.promoted DESC) AS INTEGER) AS position,
       c.id, c.name, c.price, c.img_url, CAST(c.qty * l.k AS BIGINT) AS qty, c.color,
       c.promoted, c.discount, c.salePrice
FROM links l JOIN $product_cards c ON c.id = l.productId
