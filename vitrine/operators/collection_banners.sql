SELECT id, name, mobileBanner, pcBanner, 'collection' AS type FROM collections
WHERE visible = 1
