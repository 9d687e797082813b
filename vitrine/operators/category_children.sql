-- Children of each node, or the children of its parent (0 when unknown).
WITH nodes AS (
  SELECT 0 AS node_id UNION SELECT id FROM category
), under AS (
  SELECT n.node_id,
         CASE WHEN EXISTS (SELECT 1 FROM category k WHERE k.parentsId = n.node_id)
              THEN n.node_id
              ELSE coalesce((SELECT c.parentsId FROM category c WHERE c.id = n.node_id), 0)
         END AS parent
  FROM nodes n
)
SELECT u.node_id, c.id, c.name, 'category' AS type
FROM under u JOIN category c ON c.parentsId = u.parent
