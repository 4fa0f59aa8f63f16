-- Season-by-season player lifecycle over a season grid.
WITH act AS (SELECT DISTINCT player_name, season FROM player_seasons WHERE player_name IS NOT NULL AND season IS NOT NULL),
top AS (SELECT max(season) AS m FROM player_seasons),
grid AS (
    SELECT k.player_name, k.f, CAST(p AS INTEGER) AS p
    FROM (SELECT player_name, min(season) AS f FROM act GROUP BY 1) k
    JOIN range((SELECT min(season) FROM act), (SELECT m FROM top) + 2) t(p) ON p >= k.f
)
SELECT g.player_name, g.f AS first_active_season, max(a.season) AS last_active_season,
       CASE WHEN g.p = g.f THEN 'New'
            WHEN bool_or(a.season = g.p) THEN
                CASE WHEN bool_or(a.season = g.p - 1) THEN 'Continued Playing' ELSE 'Returned from Retirement' END
            WHEN bool_or(a.season = g.p - 1) THEN 'Retired'
            ELSE 'Stayed Retired' END AS season_state,
       g.p AS current_season
FROM grid g JOIN act a ON a.player_name = g.player_name AND a.season <= g.p
GROUP BY g.player_name, g.f, g.p
