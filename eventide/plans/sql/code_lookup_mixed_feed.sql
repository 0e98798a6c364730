-- Mixed feed lookup: multi-token items upsert, single items probe.
WITH content AS (
  SELECT snapshot_no, string_agg(line, chr(10) ORDER BY line_no) AS body, count(*) AS n FROM dict_snapshots GROUP BY snapshot_no
),
changed AS (
  SELECT snapshot_no, prev_no FROM (
    SELECT snapshot_no, body, n, lag(body) OVER (ORDER BY snapshot_no) AS prev_body, lag(n) OVER (ORDER BY snapshot_no) AS prev_n,
           lag(snapshot_no) OVER (ORDER BY snapshot_no) AS prev_no
    FROM content)
  WHERE prev_no IS NULL OR body <> prev_body OR n <> prev_n
),
items AS (
  SELECT d.loaded_at AS at_t, 0 AS origin, d.snapshot_no::BIGINT AS o1, d.line_no::BIGINT AS o2, NULL::BIGINT AS seq, d.line AS item
  FROM dict_snapshots d JOIN changed c USING (snapshot_no)
  UNION ALL
  SELECT arrival_ts, 1, seq, 0, seq, value FROM code_feed WHERE topic = 'code-mixed'
),
tk AS (SELECT *, (CASE WHEN item IS NULL THEN NULL WHEN item = '' THEN [''] WHEN rtrim(item, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(item, ' '), ' ') END) AS t FROM items),
kv AS (SELECT *, coalesce(len(t) > 1, false) AS up,
              CASE WHEN coalesce(len(t) > 1, false) THEN t[1] ELSE item END AS k,
              CASE WHEN coalesce(len(t) > 1, false) THEN t[2] END AS nm FROM tk),
sc AS (SELECT *, last_value(nm IGNORE NULLS) OVER (PARTITION BY k ORDER BY at_t, origin, o1, o2 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
       FROM kv)
SELECT seq, CASE WHEN up THEN 'upsert' ELSE 'probe' END AS kind,
       CASE WHEN up THEN item ELSE coalesce(prior, 'no match') END AS result
FROM sc WHERE origin = 1
