SELECT game_id, count(*) AS count_dups FROM games GROUP BY game_id HAVING count(*) > 1
