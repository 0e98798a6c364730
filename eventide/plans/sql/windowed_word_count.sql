-- Word counts per 30 s window, dropping rows late under max(0, max ts) - 5000.
WITH parsed AS (
  SELECT seq, received_at, line, f,
         CASE WHEN line IS NULL OR line = '' OR len(f) <> 2 THEN 'filtered'
              WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'rejected'
              ELSE 'kept' END AS status
  FROM (SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) AS f FROM timed_words)
),
kept AS (SELECT seq, CAST(f[1] AS BIGINT) AS ts_ms, f[2] AS word FROM parsed WHERE status = 'kept'),
marked AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
         ts_ms - ((ts_ms % 30000) + 30000) % 30000 AS ws
  FROM kept
)
SELECT ws AS window_start_ms, word, arg_min(ts_ms, seq) AS first_ts_ms, CAST(count(*) AS BIGINT) AS n
FROM marked
WHERE mx IS NULL OR greatest(mx, 0) - 5000 < ws + 30000 - 1
GROUP BY ws, word
