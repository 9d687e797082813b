-- Category scope membership: a category lists in its own scope and in its
-- parent's; scopes are 0 and the existing category ids.
SELECT DISTINCT scope_id, category_id FROM (
  SELECT id AS scope_id, id AS category_id FROM category WHERE id IS NOT NULL
  UNION ALL
  SELECT parentsId, id FROM category WHERE id IS NOT NULL AND parentsId IS NOT NULL) m
WHERE scope_id = 0 OR scope_id IN (SELECT id FROM category)
