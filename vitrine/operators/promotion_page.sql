-- Per promotion id: the total and its cards, all of them or a page of 8.
WITH listed AS (
  SELECT * FROM $promotion_products x
), ids AS (
  SELECT id AS sales_id FROM salespromotion
  UNION SELECT salesId FROM productsales WHERE salesId IS NOT NULL
)
SELECT i.sales_id,
       CAST((SELECT count(*) FROM listed x WHERE x.sales_id = i.sales_id) AS BIGINT) AS total,
       coalesce((SELECT list(struct_pack(id := x.id, name := x.name, price := x.price,
                                         img_url := x.img_url, qty := x.qty, color := x.color,
                                         promoted := x.promoted, discount := x.discount,
                                         salePrice := x.salePrice) ORDER BY x.position)
                 FROM listed x WHERE x.sales_id = i.sales_id
                   AND ($start IS NULL OR (x.position > $start AND x.position <= $start + 8))),
                []) AS products
FROM ids i
