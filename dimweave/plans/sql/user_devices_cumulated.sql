-- Daily date lists per user and browser: a day spine joined on <=.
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
),
last_day AS (SELECT max(day) AS l FROM valid),
firsts AS (SELECT user_id, browser_type, min(day) AS f FROM user_browser GROUP BY 1, 2),
spine AS (
    SELECT CAST((SELECT min(f) FROM firsts) + CAST(i AS INTEGER) AS DATE) AS d
    FROM range(0, (SELECT (l + 1) - (SELECT min(f) FROM firsts) + 1 FROM last_day)) t(i)
),
grid AS (SELECT k.user_id, k.browser_type, s.d FROM firsts k JOIN spine s ON s.d >= k.f)
SELECT g.user_id,
       list(a.day ORDER BY a.day DESC) AS device_activity_datelist,
       g.d AS today_date,
       g.browser_type
FROM grid g
JOIN user_browser a ON a.user_id = g.user_id AND a.browser_type = g.browser_type AND a.day <= g.d

GROUP BY g.user_id, g.browser_type, g.d
