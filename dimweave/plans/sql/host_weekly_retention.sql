-- Host cohorts by the week of the first active day, and their activity in later weeks.
WITH valid AS (
    SELECT *, try_cast(substr(event_time, 1, 10) AS DATE) AS day
    FROM web_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
      AND try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
host_days AS (SELECT DISTINCT host, day FROM valid WHERE host IS NOT NULL),
cohorts AS (SELECT host, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week FROM host_days GROUP BY host),
weeks AS (
    SELECT DISTINCT h.host, c.cohort_week,
           CAST((CAST(date_trunc('week', h.day) AS DATE) - c.cohort_week) / 7 AS INTEGER) AS week_offset
    FROM host_days h JOIN cohorts c USING (host)
),
sizes AS (SELECT cohort_week, count(*) AS cohort_hosts FROM cohorts GROUP BY 1),
every_week AS (
    SELECT cohort_week, cohort_hosts, CAST(unnest(range(0, (last_week - cohort_week) // 7 + 1)) AS INTEGER) AS week_offset
    FROM sizes, (SELECT CAST(date_trunc('week', max(day)) AS DATE) AS last_week FROM host_days)
)
SELECT e.cohort_week, e.week_offset, e.cohort_hosts, count(w.host) AS active_hosts,
       count(w.host) / e.cohort_hosts AS retention
FROM every_week e LEFT JOIN weeks w USING (cohort_week, week_offset)
GROUP BY e.cohort_week, e.week_offset, e.cohort_hosts
