SELECT id, name, text FROM category
