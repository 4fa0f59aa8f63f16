-- Bitmask of the 2023-01-10 user-browser date lists: one row per key and age, summed.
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
snap AS (
    SELECT user_id, browser_type, DATE '2023-01-10' AS today_date,
           list(day ORDER BY day DESC) AS device_activity_datelist
    FROM user_browser WHERE day <= DATE '2023-01-10' GROUP BY 1, 2
),
weights AS (
    SELECT s.user_id, s.browser_type,
           CAST(sum(CASE WHEN list_contains(s.device_activity_datelist, CAST(s.today_date - CAST(a AS INTEGER) AS DATE))
                         THEN CAST(1 AS BIGINT) << CAST(32 - a AS INTEGER) ELSE 0 END) AS BIGINT) AS v
    FROM snap s, range(0, 33) t(a)
    GROUP BY 1, 2
)
SELECT s.user_id, s.browser_type, s.today_date, s.device_activity_datelist,
       lpad(bin(w.v & 4294967295), 32, '0') AS datelist_int_binary,
       CAST(bit_count(w.v & 4294967295) AS BIGINT) AS cnt_active_dates,
       w.v AS datelist_int
FROM snap s JOIN weights w USING (user_id, browser_type)
