-- One alert per three readings of a sensor at or above 100.
WITH hits AS (
  SELECT seq, sensor, value, row_number() OVER (PARTITION BY sensor ORDER BY seq) AS k
  FROM (SELECT seq, any_value(sensor) AS sensor, any_value(value) AS value FROM readings GROUP BY seq)
  WHERE value >= 100
),
g AS (
  SELECT sensor, (k - 1) // 3 + 1 AS alert_no, list(value ORDER BY seq) AS vals, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS c
  FROM hits GROUP BY sensor, (k - 1) // 3 + 1
)
SELECT sensor, CAST(alert_no AS INTEGER) AS alert_no, sensor || ' 超出指定阈值' AS message, vals, first_seq, last_seq FROM g WHERE c = 3
