SELECT id, name, text, img, 'category' AS type FROM category
WHERE visible = 1 AND id IN (SELECT parentsId FROM category)
