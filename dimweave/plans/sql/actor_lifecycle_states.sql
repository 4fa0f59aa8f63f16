-- Year-by-year actor lifecycle over a year grid.
WITH act AS (SELECT DISTINCT actorid, year FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL),
top AS (SELECT max(year) AS m FROM act),
grid AS (
    SELECT k.actorid, k.f, CAST(p AS INTEGER) AS p
    FROM (SELECT actorid, min(year) AS f FROM act GROUP BY 1) k
    JOIN range((SELECT min(year) FROM act), (SELECT m FROM top) + 2) t(p) ON p >= k.f
)
SELECT g.actorid, g.f AS first_active_year, max(a.year) AS last_active_year,
       CASE WHEN g.p = g.f THEN 'New'
            WHEN bool_or(a.year = g.p) THEN
                CASE WHEN bool_or(a.year = g.p - 1) THEN 'Continued Playing' ELSE 'Returned from Retirement' END
            WHEN bool_or(a.year = g.p - 1) THEN 'Retired'
            ELSE 'Stayed Retired' END AS state,
       g.p AS current_year
FROM grid g JOIN act a ON a.actorid = g.actorid AND a.year <= g.p
GROUP BY g.actorid, g.f, g.p
