-- Teams per season ranked by wins: 1 plus the number of teams of the season with more wins.
WITH g AS (SELECT DISTINCT * FROM games),
sides AS (
    SELECT home_team_id AS team_id, season, game_id, home_team_wins, CASE WHEN home_team_wins = 1 THEN 1 ELSE 0 END AS won FROM g
    UNION ALL
    SELECT visitor_team_id, season, game_id, home_team_wins, CASE WHEN home_team_wins = 0 THEN 1 ELSE 0 END FROM g
),
totals AS (
    SELECT team_id, season, count(DISTINCT CASE WHEN home_team_wins IS NOT NULL THEN game_id END) AS games_played,
           CAST(sum(won) AS BIGINT) AS wins
    FROM sides GROUP BY team_id, season
)
SELECT season, team_id, games_played, wins,
       CASE WHEN games_played > 0 THEN wins / games_played END AS win_share,
       CAST(1 + (SELECT count(*) FROM totals o WHERE o.season = t.season AND o.wins > t.wins) AS INTEGER) AS rank
FROM totals t
