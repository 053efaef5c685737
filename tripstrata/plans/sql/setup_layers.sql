SELECT 'raw' AS layer, 'folder' AS kind, count(*) AS row_count FROM trips
UNION ALL
SELECT 'refined', 'database', count(*) FROM kept
UNION ALL
SELECT 'trusted', 'database', count(DISTINCT (service, pickup_month)) FROM kept
