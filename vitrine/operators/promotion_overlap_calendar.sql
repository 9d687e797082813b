-- Per midnight of the range: running promotions and how their links overlap.
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(CAST($first_day AS TIMESTAMP), CAST($last_day AS TIMESTAMP),
                       INTERVAL 1 DAY) t(d)
), running AS (
  SELECT dd.day, sp.id, sp.discount
  FROM days dd JOIN salespromotion sp
    ON sp.timeStart <= CAST(dd.day AS TIMESTAMP) AND sp.timeEnd >= CAST(dd.day AS TIMESTAMP)
), per_product AS (
  SELECT r.day, ps.productId, count(*) AS n_links, count(DISTINCT r.discount) AS n_discounts
  FROM running r JOIN productsales ps ON ps.salesId = r.id
  WHERE ps.productId IS NOT NULL
  GROUP BY r.day, ps.productId
)
SELECT d.day,
       CAST((SELECT count(*) FROM running r WHERE r.day = d.day) AS BIGINT) AS running,
       CAST((SELECT count(*) FROM per_product p WHERE p.day = d.day) AS BIGINT)
         AS linked_products,
       CAST((SELECT count(*) FROM per_product p WHERE p.day = d.day AND p.n_links >= 2)
            AS BIGINT) AS multi_link_products,
       CAST((SELECT count(*) FROM per_product p WHERE p.day = d.day AND p.n_discounts >= 2)
            AS BIGINT) AS split_products
FROM days d
