WITH members AS (
  SELECT DISTINCT id AS member, unnest(path) AS ancestor FROM $category_breadcrumbs
), placed AS (
  SELECT categoryId, count(*) AS n FROM product GROUP BY categoryId
)
SELECT m.ancestor AS id, CAST(count(*) - 1 AS BIGINT) AS descendants,
       CAST(coalesce(sum(pl.n), 0) AS BIGINT) AS products
FROM members m LEFT JOIN placed pl ON pl.categoryId = m.member
GROUP BY m.ancestor
