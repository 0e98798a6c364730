-- Watermark audit of tick rows, policy tick_watermark_last_seen.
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
),
sampled AS (
  SELECT *, CASE WHEN seq = max(seq) OVER (PARTITION BY floor(epoch_us(received_at) // 1000 / 200)) THEN true ELSE false END AS is_sample
  FROM ticks
),
c AS (SELECT *, CASE WHEN is_sample THEN ts_ms - 1000 END AS cand FROM sampled),
w AS (SELECT seq, ts_ms, payload,
             max(cand) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before,
             max(cand) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm_after
      FROM c)
SELECT seq, ts_ms, payload, wm_before, wm_after, coalesce(ts_ms <= wm_before, false) AS behind FROM w
