-- The latest sighting of the device up to each logged-out request, of several at one moment the smallest user.
WITH timed AS (
    SELECT url, host, device_id, user_id, try_cast(event_time AS TIMESTAMP) AS moment FROM web_events
    WHERE device_id IS NOT NULL AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND try_cast(event_time AS TIMESTAMP) IS NOT NULL
),
sightings AS (SELECT device_id, moment, min(user_id) AS user_id FROM timed WHERE user_id IS NOT NULL GROUP BY device_id, moment)
SELECT t.url, t.host, t.device_id, t.moment AS event_timestamp,
       CAST(CAST(s.user_id AS DECIMAL(38,0)) AS VARCHAR) AS attributed_user_id, s.moment AS last_seen
FROM (SELECT * FROM timed WHERE user_id IS NULL) t
ASOF LEFT JOIN sightings s ON t.device_id = s.device_id AND t.moment >= s.moment
