SELECT id, rating AS imdb_rating, title, description FROM films
