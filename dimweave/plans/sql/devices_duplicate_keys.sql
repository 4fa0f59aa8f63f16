-- Device ids on two or more rows, with their distinct non-null browsers.
SELECT device_id, count(*) AS row_count,
       coalesce(list_sort(list(DISTINCT browser_type) FILTER (WHERE browser_type IS NOT NULL)), CAST([] AS VARCHAR[])) AS browser_types
FROM devices
GROUP BY device_id
HAVING count(*) >= 2
