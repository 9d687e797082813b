SELECT id, name FROM color
