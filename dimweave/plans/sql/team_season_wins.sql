-- Each distinct game once for its home and once for its visitor team.
WITH g AS (SELECT DISTINCT * FROM games),
sides AS (
    SELECT home_team_id AS team_id, season, game_id, home_team_wins, CASE WHEN home_team_wins = 1 THEN 1 ELSE 0 END AS won FROM g
    UNION ALL
    SELECT visitor_team_id, season, game_id, home_team_wins, CASE WHEN home_team_wins = 0 THEN 1 ELSE 0 END FROM g
)
SELECT team_id, season, count(DISTINCT CASE WHEN home_team_wins IS NOT NULL THEN game_id END) AS games_played,
       CAST(sum(won) AS BIGINT) AS wins
FROM sides GROUP BY team_id, season
