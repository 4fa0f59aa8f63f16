-- Box-score game ids (null as one value) with no games row.
SELECT game_id, count(*) AS detail_rows FROM game_details d
WHERE game_id IS NULL OR NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = d.game_id)
GROUP BY game_id
