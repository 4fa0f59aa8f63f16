-- Daily date lists per host: a day spine joined on <=.
WITH valid AS (
    SELECT *, try_cast(substr(event_time, 1, 10) AS DATE) AS day
    FROM web_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
      AND try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
host_days AS (SELECT DISTINCT host, day FROM valid WHERE host IS NOT NULL),
last_day AS (SELECT max(day) AS l FROM valid),
firsts AS (SELECT host, min(day) AS f FROM host_days GROUP BY 1),
spine AS (
    SELECT CAST((SELECT min(f) FROM firsts) + CAST(i AS INTEGER) AS DATE) AS d
    FROM range(0, (SELECT (l + 1) - (SELECT min(f) FROM firsts) + 1 FROM last_day)) t(i)
),
grid AS (SELECT k.host, s.d FROM firsts k JOIN spine s ON s.d >= k.f)
SELECT g.host,
       list(a.day ORDER BY a.day DESC) AS host_activity_datelist,
       g.d AS today_date
FROM grid g
JOIN host_days a ON a.host = g.host AND a.day <= g.d

GROUP BY g.host, g.d
