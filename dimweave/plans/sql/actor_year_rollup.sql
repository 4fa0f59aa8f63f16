-- Per actor id, name and year.
WITH credits AS (SELECT * FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL),
g AS (
    SELECT actorid, actor, year,
           list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid} ORDER BY filmid DESC NULLS FIRST, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST) AS films,
           round(avg(rating), 2) AS avg_rating
    FROM credits GROUP BY actorid, actor, year
)
SELECT actorid, actor, year, films, avg_rating,
       CASE WHEN avg_rating IS NULL THEN NULL WHEN avg_rating > 8 THEN 'star' WHEN avg_rating > 7 THEN 'good'
            WHEN avg_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class
FROM g
