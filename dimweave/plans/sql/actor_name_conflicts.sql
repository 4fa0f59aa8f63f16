-- (actorid, year) groups with a null id or several names.
SELECT actorid, year, count(DISTINCT actor) AS name_count, count(*) AS row_count
FROM actor_films GROUP BY actorid, year
HAVING actorid IS NULL OR count(DISTINCT actor) >= 2
