-- Every day from the day before the first valid event day through the last.
WITH valid AS (
    SELECT *, try_cast(substr(event_time, 1, 10) AS DATE) AS day
    FROM web_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
      AND try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM valid)
SELECT CAST(b.lo - 1 + CAST(i AS INTEGER) AS DATE) AS day
FROM b, range(0, (SELECT hi - lo + 2 FROM b)) t(i)
