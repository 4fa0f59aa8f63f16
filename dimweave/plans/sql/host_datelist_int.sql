-- Bitmask of the 2023-01-10 host date lists.
WITH valid AS (
    SELECT *, try_cast(substr(event_time, 1, 10) AS DATE) AS day
    FROM web_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
      AND try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
host_days AS (SELECT DISTINCT host, day FROM valid WHERE host IS NOT NULL),
snap AS (
    SELECT host, DATE '2023-01-10' AS today_date, list(day ORDER BY day DESC) AS host_activity_datelist
    FROM host_days WHERE day <= DATE '2023-01-10' GROUP BY 1
),
weights AS (
    SELECT s.host,
           CAST(sum(CASE WHEN list_contains(s.host_activity_datelist, CAST(s.today_date - CAST(a AS INTEGER) AS DATE))
                         THEN CAST(1 AS BIGINT) << CAST(32 - a AS INTEGER) ELSE 0 END) AS BIGINT) AS v
    FROM snap s, range(0, 33) t(a)
    GROUP BY 1
)
SELECT s.host, s.today_date, s.host_activity_datelist,
       lpad(bin(w.v & 4294967295), 32, '0') AS datelist_int_binary,
       CAST(bit_count(w.v & 4294967295) AS BIGINT) AS cnt_active_dates,
       w.v AS datelist_int
FROM snap s JOIN weights w USING (host)
