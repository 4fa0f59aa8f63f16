-- Requested device ids with no registration.
SELECT device_id, count(*) AS events
FROM web_events e
WHERE device_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = e.device_id)
GROUP BY device_id
