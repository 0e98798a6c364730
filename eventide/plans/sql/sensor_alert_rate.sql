WITH once AS (SELECT DISTINCT seq, sensor, value, read_at FROM readings),
ranked AS (
  SELECT *, value >= 100 AS hit,
    count(*) FILTER (value >= 100) OVER (PARTITION BY sensor ORDER BY seq) AS k
  FROM once)
SELECT sensor, CAST(read_at AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) FILTER (hit) AS breaches, count(*) FILTER (hit AND k % 3 = 0) AS alerts
FROM ranked GROUP BY ALL
