-- States from the dense snapshot, previous row by a correlated max.
WITH from_players AS (
    SELECT p.player_name, p.current_season, p.is_active,
           CASE WHEN q.is_active IS NULL AND p.is_active THEN 'New'
                WHEN p.is_active AND q.is_active THEN 'Continued Playing'
                WHEN p.is_active AND NOT q.is_active THEN 'Returned from Retirement'
                WHEN NOT p.is_active AND q.is_active THEN 'Retired'
                ELSE 'Stayed Retired' END AS season_state
    FROM players p
    LEFT JOIN players q ON q.player_name = p.player_name
        AND q.current_season = (SELECT max(r.current_season) FROM players r
                                WHERE r.player_name = p.player_name AND r.current_season < p.current_season)
    WHERE p.player_name IS NOT NULL
)
SELECT * FROM from_players
