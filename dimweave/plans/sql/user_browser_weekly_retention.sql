-- User-browser cohorts by the week of the first active day, and their activity in later weeks.
WITH valid AS (
    SELECT *, try_cast(substr(event_time, 1, 10) AS DATE) AS day
    FROM web_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
      AND try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
host_days AS (
    SELECT DISTINCT CAST(v.user_id AS VARCHAR) || '/' || d.browser_type AS host, v.day
    FROM valid v JOIN devices d ON v.device_id = d.device_id
    WHERE v.user_id IS NOT NULL AND d.browser_type IS NOT NULL
),
cohorts AS (SELECT host, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week FROM host_days GROUP BY host),
weeks AS (
    SELECT DISTINCT h.host, c.cohort_week,
           CAST((CAST(date_trunc('week', h.day) AS DATE) - c.cohort_week) / 7 AS INTEGER) AS week_offset
    FROM host_days h JOIN cohorts c USING (host)
),
sizes AS (SELECT cohort_week, count(*) AS cohort_hosts FROM cohorts GROUP BY 1)
SELECT w.cohort_week, w.week_offset, s.cohort_hosts AS cohort_keys, count(*) AS active_keys,
       count(*) / s.cohort_hosts AS retention
FROM weeks w JOIN sizes s USING (cohort_week)
GROUP BY w.cohort_week, w.week_offset, s.cohort_hosts
