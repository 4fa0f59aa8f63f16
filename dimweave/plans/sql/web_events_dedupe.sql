SELECT DISTINCT * FROM web_events
