WITH l AS (
  SELECT ps.productId, ps.salesId, sp.id IS NOT NULL AS active, sp.discount
  FROM productsales ps
  LEFT JOIN salespromotion sp ON sp.id = ps.salesId
        AND sp.timeStart <= $as_of AND sp.timeEnd >= $as_of
  WHERE ps.productId IS NOT NULL
)
SELECT productId, CAST(count(*) AS BIGINT) AS links,
       CAST(count(DISTINCT salesId) AS BIGINT) AS promotions,
       CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active_links,
       CAST(count(*) FILTER (WHERE NOT active) AS BIGINT) AS inactive_links,
       CAST(count(DISTINCT discount) FILTER (WHERE active) AS BIGINT) AS active_discounts,
       CAST(count(DISTINCT CASE WHEN active THEN discount END)
            + max(CASE WHEN NOT active OR discount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS cards
FROM l GROUP BY productId HAVING count(*) >= 2
