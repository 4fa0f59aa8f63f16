-- Every two box scores of a game with minutes, and what they say of the two players.
WITH box AS (SELECT DISTINCT game_id, team_id, player_id FROM game_details WHERE min IS NOT NULL),
results AS (SELECT DISTINCT game_id, home_team_id, home_team_wins FROM games),
met AS (
    SELECT a.player_id AS player_a, b.player_id AS player_b, a.game_id, a.team_id = b.team_id AS together,
           a.team_id = b.team_id AND coalesce((r.home_team_wins = 1 AND a.team_id = r.home_team_id)
                                           OR (r.home_team_wins = 0 AND a.team_id <> r.home_team_id), false) AS won
    FROM box a JOIN box b ON a.game_id = b.game_id AND a.player_id < b.player_id LEFT JOIN results r ON r.game_id = a.game_id
)
SELECT player_a, player_b,
       count(DISTINCT CASE WHEN together THEN game_id END) AS games_together,
       count(DISTINCT CASE WHEN NOT together THEN game_id END) AS games_against,
       count(DISTINCT CASE WHEN won THEN game_id END) AS wins_together
FROM met GROUP BY player_a, player_b
