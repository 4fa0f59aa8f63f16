-- Names shared by several ids.
SELECT actor, count(DISTINCT actorid) AS actorid_count, list_sort(list(DISTINCT actorid)) AS actorids
FROM actor_films WHERE actor IS NOT NULL AND actorid IS NOT NULL
GROUP BY actor HAVING count(DISTINCT actorid) >= 2
