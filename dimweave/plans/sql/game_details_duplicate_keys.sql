SELECT game_id, team_id, player_id, count(*) AS count_dups FROM game_details
GROUP BY game_id, team_id, player_id HAVING count(*) > 1
