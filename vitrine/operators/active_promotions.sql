SELECT id, name FROM salespromotion
WHERE visible = 1 AND timeStart <= $as_of AND timeEnd >= $as_of
