-- Players whose known scoring class differs from the one on their previous snapshot row.
WITH named AS (SELECT * FROM players WHERE player_name IS NOT NULL),
paired AS (
    SELECT p.current_season, q.scoring_class AS from_class, p.scoring_class AS to_class
    FROM named p
    JOIN named q ON q.player_name = p.player_name
     AND q.current_season = (SELECT max(r.current_season) FROM named r
                             WHERE r.player_name = p.player_name AND r.current_season < p.current_season)
)
SELECT current_season, from_class, to_class, count(*) AS players
FROM paired
WHERE from_class IS NOT NULL AND to_class IS NOT NULL AND from_class <> to_class
GROUP BY 1, 2, 3
