-- Running promotion banners, then collection banners, each by id.
SELECT CAST(row_number() OVER (ORDER BY section, id) AS INTEGER) AS position,
       id, name, mobileBanner, pcBanner, type
FROM (
  SELECT 1 AS section, id, name, mobileBanner, pcBanner, 'sale' AS type FROM salespromotion
  WHERE visible = 1 AND timeStart <= $as_of AND timeEnd >= $as_of
  UNION ALL
  SELECT 2, id, name, mobileBanner, pcBanner, 'collection' FROM collections WHERE visible = 1
) b
