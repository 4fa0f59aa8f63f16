-- Rows whose event_time is missing or not a valid timestamp.
SELECT url, referrer, user_id, device_id, host, event_time,
       CASE WHEN event_time IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM web_events
WHERE event_time IS NULL
   OR NOT regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
   OR try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NULL
