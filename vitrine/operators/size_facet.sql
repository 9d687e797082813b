SELECT DISTINCT size FROM size_stock
