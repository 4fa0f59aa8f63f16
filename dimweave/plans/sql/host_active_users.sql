-- Distinct users of the last 1, 7 and 28 days, counted anew for every host and day.
WITH valid AS (
    SELECT host, user_id, CAST(try_cast(event_time AS TIMESTAMP) AS DATE) AS day FROM web_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND try_cast(event_time AS TIMESTAMP) IS NOT NULL
),
used AS (SELECT DISTINCT host, user_id, day FROM valid WHERE host IS NOT NULL AND user_id IS NOT NULL),
spine AS (
    SELECT host, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM valid), INTERVAL 1 DAY)) AS DATE) AS day
    FROM used GROUP BY host
)
SELECT s.host, s.day,
       count(DISTINCT CASE WHEN u.day = s.day THEN u.user_id END) AS users_1_day,
       count(DISTINCT CASE WHEN u.day > s.day - 7 THEN u.user_id END) AS users_7_days,
       count(DISTINCT u.user_id) AS users_28_days
FROM spine s LEFT JOIN used u ON u.host = s.host AND u.day BETWEEN s.day - 27 AND s.day
GROUP BY s.host, s.day
