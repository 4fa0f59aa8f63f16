-- Change flags from a self join on the year before; streak ids from a correlated sum.
WITH credits AS (SELECT * FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL),
yearly AS (
    SELECT actorid, year, max(actor) AS name, round(avg(rating), 2) AS r FROM credits GROUP BY 1, 2
),
firsts AS (SELECT actorid, min(year) AS f FROM credits GROUP BY 1),
years AS (
    SELECT CAST(y AS INTEGER) AS y
    FROM range((SELECT min(year) FROM credits), (SELECT max(year) FROM credits) + 2) t(y)
),
grid AS (SELECT k.actorid, y.y AS current_year FROM firsts k JOIN years y ON y.y >= k.f),
snapshots AS (
    SELECT g.actorid,
           (SELECT arg_max(name, year) FROM yearly w WHERE w.actorid = g.actorid AND w.year <= g.current_year) AS actor,
           (SELECT list({'film': c.film, 'votes': c.votes, 'rating': c.rating, 'filmid': c.filmid}
                        ORDER BY c.year DESC, c.filmid DESC NULLS FIRST, c.film NULLS FIRST, c.votes NULLS FIRST, c.rating NULLS FIRST)
              FROM credits c WHERE c.actorid = g.actorid AND c.year <= g.current_year) AS films,
           (SELECT CASE WHEN w.r > 8 THEN 'star' WHEN w.r > 7 THEN 'good' WHEN w.r > 6 THEN 'average' ELSE 'bad' END
              FROM yearly w WHERE w.actorid = g.actorid AND w.year <= g.current_year AND w.r IS NOT NULL
              ORDER BY w.year DESC LIMIT 1) AS quality_class,
           EXISTS (SELECT 1 FROM yearly w WHERE w.actorid = g.actorid AND w.year = g.current_year) AS is_active,
           g.current_year
    FROM grid g
),
upto AS (SELECT * FROM snapshots WHERE current_year <= 2021),
paired AS (
    SELECT s.actorid, s.actor, s.current_year, s.quality_class, s.is_active,
           p.quality_class AS previous_quality_class, p.is_active AS previous_is_active,
           CASE WHEN p.actorid IS NULL THEN 0
                WHEN s.quality_class IS NOT DISTINCT FROM p.quality_class
                 AND s.is_active IS NOT DISTINCT FROM p.is_active THEN 0 ELSE 1 END AS change_indicator
    FROM upto s LEFT JOIN upto p ON p.actorid = s.actorid AND p.current_year = s.current_year - 1
),
streaks AS (
    SELECT a.*, (SELECT CAST(sum(b.change_indicator) AS BIGINT) FROM paired b
                 WHERE b.actorid = a.actorid AND b.current_year <= a.current_year) AS streak_identifier
    FROM paired a
)
SELECT actorid, actor, current_year, quality_class, is_active, previous_quality_class, previous_is_active,
       CAST(change_indicator AS INTEGER) AS change_indicator, streak_identifier
FROM streaks
