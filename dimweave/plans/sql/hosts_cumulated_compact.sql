-- The distinct active days of every host in both parts of the request log, newest first.
WITH valid AS (
    SELECT host, CAST(try_cast(event_time AS TIMESTAMP) AS DATE) AS day
    FROM (SELECT host, event_time FROM web_events UNION ALL SELECT host, event_time FROM later_requests)
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND try_cast(event_time AS TIMESTAMP) IS NOT NULL
)
SELECT host, list(DISTINCT day ORDER BY day DESC) AS host_activity_datelist, (SELECT max(day) + 1 FROM valid) AS today_date
FROM valid WHERE host IS NOT NULL GROUP BY host
