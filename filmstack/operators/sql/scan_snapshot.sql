SELECT id, title, description, creation_date, rating, type, created, modified FROM film_work
