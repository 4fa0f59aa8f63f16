-- Home-win flags outside 0/1 or disagreeing with the scores.
SELECT game_id, pts_home, pts_away, home_team_wins,
       CASE WHEN home_team_wins NOT IN (0, 1) THEN 'domain' ELSE 'mismatch' END AS problem
FROM games
WHERE home_team_wins IS NOT NULL
  AND (home_team_wins NOT IN (0, 1)
       OR (pts_home IS NOT NULL AND pts_away IS NOT NULL
           AND home_team_wins <> CASE WHEN pts_home > pts_away THEN 1 ELSE 0 END))
