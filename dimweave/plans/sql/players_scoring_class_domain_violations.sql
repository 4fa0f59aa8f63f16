SELECT player_name, current_season, scoring_class FROM players
WHERE scoring_class IS NOT NULL AND scoring_class NOT IN ('star', 'good', 'average', 'bad')
