-- Distinct active users per day and browser.
WITH valid AS (
    SELECT *, try_cast(substr(event_time, 1, 10) AS DATE) AS day
    FROM web_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
      AND try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
user_browser AS (
    SELECT DISTINCT CAST(v.user_id AS VARCHAR) AS user_id, d.browser_type, v.day
    FROM valid v JOIN devices d ON v.device_id = d.device_id
    WHERE v.user_id IS NOT NULL AND d.browser_type IS NOT NULL
)
SELECT day, browser_type, count(DISTINCT user_id) AS active_users
FROM user_browser GROUP BY day, browser_type
