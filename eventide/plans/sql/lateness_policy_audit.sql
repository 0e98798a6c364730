-- Rows per watermark policy and window status, zero counts included.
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
s AS (
  SELECT *, CASE WHEN seq = max(seq) OVER (PARTITION BY floor(epoch_us(received_at) // 1000 / 200)) THEN ts_ms - 1000 END AS c_last,
         ts_ms - ((ts_ms % 2000) + 2000) % 2000 + 2000 AS we
  FROM ticks
),
w AS (
  SELECT we,
    max(ts_ms - 10000) OVER o AS bounded,
    max(source_wm_ms) OVER o AS source,
    max(c_last) OVER o AS last_seen,
    max(CASE WHEN payload = 'hetu' THEN ts_ms - 1000 END) OVER o AS punctuated,
    max(ts_ms - 1) OVER o AS ascending
  FROM s WINDOW o AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
allrows AS (
  SELECT p.policy, w.we,
         CASE p.policy WHEN 'bounded' THEN w.bounded WHEN 'source' THEN w.source WHEN 'last_seen' THEN w.last_seen
                       WHEN 'punctuated' THEN w.punctuated ELSE w.ascending END AS wmb
  FROM w, (VALUES ('bounded'), ('source'), ('last_seen'), ('punctuated'), ('ascending')) p(policy)
),
st AS (
  SELECT policy, CASE WHEN wmb IS NULL OR wmb < we - 1 THEN 'on_time' WHEN wmb < we + 1999 THEN 'allowed' ELSE 'late' END AS status
  FROM allrows
),
grid AS (SELECT * FROM (VALUES ('bounded'), ('source'), ('last_seen'), ('punctuated'), ('ascending')) a(policy),
                       (VALUES ('on_time'), ('allowed'), ('late')) b(status))
SELECT g.policy, g.status, CAST(count(st.policy) AS BIGINT) AS n
FROM grid g LEFT JOIN st ON st.policy = g.policy AND st.status = g.status
GROUP BY g.policy, g.status
