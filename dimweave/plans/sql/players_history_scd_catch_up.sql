-- One state for every season since a player's first, stored or late, joined into runs of equal states.
WITH stored AS (
    SELECT DISTINCT player_name, current_season AS season, scoring_class FROM players
    WHERE player_name IS NOT NULL AND is_active AND current_season <= 2022
),
late AS (
    SELECT player_name, season,
           CASE WHEN max(pts) > 20 THEN 'star' WHEN max(pts) > 15 THEN 'good' WHEN max(pts) > 10 THEN 'average' ELSE 'bad' END AS scoring_class
    FROM player_seasons l WHERE player_name IS NOT NULL AND season <= 2022
      AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.player_name = l.player_name AND s.season = l.season)
    GROUP BY player_name, season
),
played AS (
    SELECT * FROM late UNION ALL SELECT * FROM stored WHERE player_name IN (SELECT player_name FROM late)
),
spine AS (SELECT player_name, unnest(generate_series(min(season), 2022)) AS season FROM played GROUP BY player_name),
states AS (
    SELECT s.player_name, CAST(s.season AS INTEGER) AS season, p.scoring_class, p.season = s.season AS is_active
    FROM spine s ASOF JOIN played p ON s.player_name = p.player_name AND s.season >= p.season
    UNION ALL
    SELECT DISTINCT player_name, current_season, scoring_class, is_active FROM players
    WHERE player_name IS NOT NULL AND current_season <= 2022 AND player_name NOT IN (SELECT player_name FROM late)
),
runs AS (
    SELECT *, season - row_number() OVER (PARTITION BY player_name, scoring_class, is_active ORDER BY season) AS run FROM states
)
SELECT player_name, scoring_class, is_active, min(season) AS start_season, max(season) AS end_season, 2022 AS current_season
FROM runs GROUP BY player_name, scoring_class, is_active, run
