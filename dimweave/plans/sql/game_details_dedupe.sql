-- Rows sharing a key are copies, so distinct rows are one per key.
SELECT DISTINCT * FROM game_details
