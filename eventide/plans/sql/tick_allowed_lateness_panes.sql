-- Every firing of every 2 s tick window with its member seqs.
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
cls AS (
  SELECT *, ts_ms - ((ts_ms % 2000) + 2000) % 2000 AS ws,
         ts_ms - ((ts_ms % 2000) + 2000) % 2000 + 2000 AS we,
         max(source_wm_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wmb
  FROM ticks
),
st AS (
  SELECT *, CASE WHEN wmb IS NULL OR wmb < we - 1 THEN 'on_time' WHEN wmb < we + 1999 THEN 'allowed' ELSE 'late' END AS status
  FROM cls
),
members AS (
  SELECT *, row_number() OVER (PARTITION BY payload, ws ORDER BY seq) AS idx,
         count(*) FILTER (WHERE status = 'on_time') OVER (PARTITION BY payload, ws) AS n_on
  FROM st WHERE status <> 'late'
),
ends AS (
  SELECT payload, ws, idx AS pane_end FROM members
  WHERE (status = 'on_time' AND idx = n_on) OR status = 'allowed'
),
panes AS (
  SELECT payload, ws, pane_end, row_number() OVER (PARTITION BY payload, ws ORDER BY pane_end) AS pane_no FROM ends
)
SELECT p.payload, p.ws AS window_start_ms, CAST(p.pane_no AS INTEGER) AS pane_no,
       list(m.seq ORDER BY m.seq) AS seqs, CAST(count(*) AS BIGINT) AS n
FROM panes p JOIN members m ON m.payload IS NOT DISTINCT FROM p.payload AND m.ws = p.ws AND m.idx <= p.pane_end
GROUP BY p.payload, p.ws, p.pane_no
