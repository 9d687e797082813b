-- Walk up parentsId until 0, NULL, an unknown id or a repeat.
WITH RECURSIVE walk AS (
  SELECT id, parentsId AS cur, [id] AS path, [name] AS path_names FROM category
  UNION ALL
  SELECT w.id, c.parentsId, list_prepend(c.id, w.path), list_prepend(c.name, w.path_names)
  FROM walk w JOIN category c ON c.id = w.cur
  WHERE w.cur <> 0 AND NOT list_contains(w.path, w.cur)
), ended AS (
  SELECT id, CAST(len(path) - 1 AS INTEGER) AS depth, path, path_names,
         CASE WHEN cur IS NULL THEN 'null_parent'
              WHEN cur = 0 THEN 'root'
              WHEN cur NOT IN (SELECT id FROM category) THEN 'missing_parent'
              WHEN list_contains(path, cur) THEN 'cycle' END AS ends
  FROM walk
)
SELECT id, depth, path, path_names, ends FROM ended WHERE ends IS NOT NULL
