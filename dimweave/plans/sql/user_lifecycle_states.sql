-- Day-by-day user lifecycle over a spine of days.
WITH valid AS (
    SELECT *, try_cast(substr(event_time, 1, 10) AS DATE) AS day
    FROM web_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
      AND try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
act AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, day FROM valid WHERE user_id IS NOT NULL),
last_day AS (SELECT max(day) AS l FROM valid),
firsts AS (SELECT user_id, min(day) AS f FROM act GROUP BY 1),
spine AS (
    SELECT CAST((SELECT min(f) FROM firsts) + CAST(i AS INTEGER) AS DATE) AS d
    FROM range(0, (SELECT (l + 1) - (SELECT min(f) FROM firsts) + 1 FROM last_day)) t(i)
),
grid AS (SELECT k.user_id, k.f, s.d FROM firsts k JOIN spine s ON s.d >= k.f)
SELECT g.user_id, g.f AS first_active_day, max(a.day) AS last_active_day,
       CASE WHEN g.d = g.f THEN 'New'
            WHEN bool_or(a.day = g.d) THEN
                CASE WHEN bool_or(a.day = g.d - 1) THEN 'Continued Playing' ELSE 'Returned from Retirement' END
            WHEN bool_or(a.day = g.d - 1) THEN 'Retired'
            ELSE 'Stayed Retired' END AS state,
       g.d AS today_date
FROM grid g JOIN act a ON a.user_id = g.user_id AND a.day <= g.d
GROUP BY g.user_id, g.f, g.d
