WITH asked AS (
  SELECT trim(lower(searchStr), ' ') AS search_text, count(*) AS searches FROM search_log
  WHERE trim(searchStr, ' ') <> '' AND NOT regexp_matches(searchStr, '[%_]') GROUP BY 1
), stocked AS (
  SELECT DISTINCT p.id, lower(p.name) AS name
  FROM product p JOIN variation v ON v.productId = p.id JOIN size_stock s ON s.variantId = v.id
), useful AS (
  SELECT a.search_text, a.searches, count(*) AS products
  FROM asked a JOIN stocked p ON contains(p.name, a.search_text) GROUP BY ALL
)
SELECT left(search_text, CAST(k AS INTEGER)) AS prefix,
       CAST(row_number() OVER (PARTITION BY prefix ORDER BY searches DESC, search_text) AS INTEGER) AS position,
       search_text, searches, products
FROM (SELECT *, unnest(range(1, length(search_text) + 1)) AS k FROM useful)
QUALIFY position <= $n
