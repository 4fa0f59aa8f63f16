SELECT DISTINCT * FROM actor_films
