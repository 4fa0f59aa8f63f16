-- Users per browser with activity on 2023-01-10, within the 7 and the 28 days ending on it.
WITH valid AS (
    SELECT *, try_cast(substr(event_time, 1, 10) AS DATE) AS day
    FROM web_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
      AND try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
user_browser AS (
    SELECT DISTINCT CAST(v.user_id AS VARCHAR) AS user_id, d.browser_type, v.day
    FROM valid v JOIN devices d ON v.device_id = d.device_id
    WHERE v.user_id IS NOT NULL AND d.browser_type IS NOT NULL AND v.day <= DATE '2023-01-10'
)
SELECT browser_type, DATE '2023-01-10' AS today_date,
       count(DISTINCT CASE WHEN day = DATE '2023-01-10' THEN user_id END) AS daily_active,
       count(DISTINCT CASE WHEN day > DATE '2023-01-10' - 7 THEN user_id END) AS weekly_active,
       count(DISTINCT CASE WHEN day > DATE '2023-01-10' - 28 THEN user_id END) AS monthly_active
FROM user_browser
GROUP BY browser_type
