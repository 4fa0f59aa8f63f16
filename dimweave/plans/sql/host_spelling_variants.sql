-- Hosts that differ only in ASCII case or one trailing dot.
WITH h AS (SELECT host, count(*) AS n FROM web_events WHERE host IS NOT NULL GROUP BY host),
low AS (SELECT host, n, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS x FROM h),
c AS (SELECT host, n, CASE WHEN ends_with(x, '.') THEN left(x, length(x) - 1) ELSE x END AS canonical_host FROM low)
SELECT canonical_host, list_sort(list(host)) AS spellings, CAST(sum(n) AS BIGINT) AS events
FROM c GROUP BY canonical_host HAVING count(*) >= 2
