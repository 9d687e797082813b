SELECT max(price) AS maxPrice FROM product
