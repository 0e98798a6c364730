-- Time, payload and carried watermark of every tick line.
WITH tparsed AS (
  SELECT seq, received_at, line, f,
         CASE WHEN f IS NULL OR len(f) < 2 THEN 'fewer than two tab fields'
              WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad time'
              WHEN len(f) >= 3 AND (NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL) THEN 'bad watermark'
         END AS reject_reason
  FROM (SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END) AS f FROM tick_lines)
),
ticks AS (
  SELECT seq, received_at, line, CAST(f[1] AS BIGINT) AS ts_ms, f[2] AS payload,
         CASE WHEN len(f) >= 3 THEN CAST(f[3] AS BIGINT) END AS source_wm_ms
  FROM tparsed WHERE reject_reason IS NULL
)
SELECT seq,
       CASE WHEN reject_reason IS NULL THEN CAST(f[1] AS BIGINT) END AS ts_ms,
       CASE WHEN reject_reason IS NULL THEN f[2] END AS payload,
       CASE WHEN reject_reason IS NULL AND len(f) >= 3 THEN CAST(f[3] AS BIGINT) END AS source_wm_ms,
       reject_reason
FROM tparsed
