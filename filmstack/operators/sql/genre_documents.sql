SELECT id, name, description FROM genres
