-- Changed dictionary lines and code-mixed messages as one bag.
WITH content AS (
  SELECT snapshot_no, string_agg(line, chr(10) ORDER BY line_no) AS body, count(*) AS n FROM dict_snapshots GROUP BY snapshot_no
),
changed AS (
  SELECT snapshot_no, prev_no FROM (
    SELECT snapshot_no, body, n, lag(body) OVER (ORDER BY snapshot_no) AS prev_body, lag(n) OVER (ORDER BY snapshot_no) AS prev_n,
           lag(snapshot_no) OVER (ORDER BY snapshot_no) AS prev_no
    FROM content)
  WHERE prev_no IS NULL OR body <> prev_body OR n <> prev_n
)
SELECT 'dict' AS origin, d.loaded_at AS at_ts, d.line FROM dict_snapshots d JOIN changed c USING (snapshot_no)
UNION ALL
SELECT 'kafka', arrival_ts, value FROM code_feed WHERE topic = 'code-mixed'
