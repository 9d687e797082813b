WITH asked AS (
  SELECT lower(searchStr) AS search_text, count(*) AS searches, max(timeSearch) AS last_searched
  FROM search_log WHERE searchStr IS NOT NULL GROUP BY 1
), stocked AS (
  SELECT p.id, lower(p.name) AS name, coalesce(sum(s.quantity), 0) AS qty
  FROM product p JOIN variation v ON v.productId = p.id JOIN size_stock s ON s.variantId = v.id
  GROUP BY p.id, p.name
)
SELECT a.search_text, a.searches, a.last_searched, count(p.id) AS products,
       count(p.id) FILTER (WHERE p.qty > 0) AS in_stock
FROM asked a LEFT JOIN stocked p ON p.name LIKE '%' || a.search_text || '%'
GROUP BY ALL
