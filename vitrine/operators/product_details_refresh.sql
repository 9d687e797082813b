-- Detail documents that differ between two instants, from the documents' own
-- query at either instant.
WITH published AS ($published), present AS ($current)
SELECT coalesce(n.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'new' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.name, n.img_url, n.price, n.discount, n.salePrice, n.description, n.categoryId, n.variants
FROM published b FULL JOIN present n ON b.id = n.id
WHERE b IS DISTINCT FROM n
