-- Menu: running promotions, parent categories with children, collections.
WITH nodes AS (
  SELECT 0 AS node_id UNION SELECT id FROM category
), under AS (
  SELECT n.node_id,
         CASE WHEN EXISTS (SELECT 1 FROM category k WHERE k.parentsId = n.node_id)
              THEN n.node_id
              ELSE coalesce((SELECT c.parentsId FROM category c WHERE c.id = n.node_id), 0)
         END AS parent
  FROM nodes n
), kids AS (
  SELECT u.node_id, list(struct_pack(id := c.id, name := c.name, type := 'category')
                         ORDER BY c.id) AS children
  FROM under u JOIN category c ON c.parentsId = u.parent
  GROUP BY u.node_id
), rows AS (
  SELECT 1 AS section, id, name, 'sale' AS type, NULL AS children FROM salespromotion
  WHERE visible = 1 AND timeStart <= $as_of AND timeEnd >= $as_of
  UNION ALL
  SELECT 2, c.id, c.name, 'category', coalesce(k.children, []) FROM category c
  LEFT JOIN kids k ON k.node_id = c.id
  WHERE c.visible = 1 AND c.id IN (SELECT parentsId FROM category)
  UNION ALL
  SELECT 3, id, name, 'collection', NULL FROM collections WHERE visible = 1
)
SELECT CAST(row_number() OVER (ORDER BY section, id) AS INTEGER) AS position,
       CAST(section AS INTEGER) AS section, id, name, type, children
FROM rows
