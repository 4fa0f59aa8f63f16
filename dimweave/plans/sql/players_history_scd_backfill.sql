-- Player runs of unchanged class and flag up to 2021.
WITH named AS (SELECT * FROM players WHERE player_name IS NOT NULL AND current_season <= 2021),
paired AS (
    SELECT s.player_name, s.current_season, s.scoring_class, s.is_active,
           CASE WHEN p.player_name IS NULL THEN 0
                WHEN s.scoring_class IS NOT DISTINCT FROM p.scoring_class
                 AND s.is_active IS NOT DISTINCT FROM p.is_active THEN 0 ELSE 1 END AS chg
    FROM named s LEFT JOIN named p ON p.player_name = s.player_name AND p.current_season = s.current_season - 1
),
streaks AS (
    SELECT a.*, (SELECT sum(b.chg) FROM paired b WHERE b.player_name = a.player_name
                 AND b.current_season <= a.current_season) AS sid
    FROM paired a
)
SELECT player_name, scoring_class, is_active,
       CAST(min(current_season) AS INTEGER) AS start_season, CAST(max(current_season) AS INTEGER) AS end_season,
       2021 AS current_season
FROM streaks GROUP BY player_name, sid, scoring_class, is_active
