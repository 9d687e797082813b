SELECT id, name FROM collections WHERE visible = 1
