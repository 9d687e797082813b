-- Every collection's distinct linked products, one card each, newest first.
WITH links AS (
  SELECT DISTINCT collectionId, productId FROM productcollection
  WHERE collectionId IS NOT NULL AND productId IS NOT NULL
)
SELECT l.collectionId AS collection_id,
       CAST(row_number() OVER (PARTITION BY l.collectionId ORDER BY c.id DESC) AS INTEGER)
         AS position,
       c.id, c.name, c.price, c.img_url, c.qty, c.color, c.promoted, c.discount, c.salePrice
FROM links l JOIN $product_cards_corrected c ON c.id = l.productId
