-- Codes added, removed or renamed by each changed poll.
WITH dparsed AS (
  SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS t FROM dict_snapshots
),
dl AS (SELECT line_id, snapshot_no, loaded_at, line_no, t[1] AS code, t[2] AS name FROM dparsed WHERE len(t) >= 2), content AS (
  SELECT snapshot_no, string_agg(line, chr(10) ORDER BY line_no) AS body, count(*) AS n FROM dict_snapshots GROUP BY snapshot_no
),
changed AS (
  SELECT snapshot_no, prev_no FROM (
    SELECT snapshot_no, body, n, lag(body) OVER (ORDER BY snapshot_no) AS prev_body, lag(n) OVER (ORDER BY snapshot_no) AS prev_n,
           lag(snapshot_no) OVER (ORDER BY snapshot_no) AS prev_no
    FROM content)
  WHERE prev_no IS NULL OR body <> prev_body OR n <> prev_n
),
maps AS (SELECT snapshot_no, code, arg_max(name, line_no) AS name FROM dl GROUP BY snapshot_no, code),
pairs AS (SELECT snapshot_no, prev_no FROM changed WHERE prev_no IS NOT NULL),
nw AS (SELECT p.snapshot_no, m.code, m.name FROM pairs p JOIN maps m ON m.snapshot_no = p.snapshot_no),
od AS (SELECT p.snapshot_no, m.code, m.name FROM pairs p JOIN maps m ON m.snapshot_no = p.prev_no)
SELECT coalesce(nw.snapshot_no, od.snapshot_no) AS snapshot_no, coalesce(nw.code, od.code) AS code,
       CASE WHEN od.code IS NULL THEN 'added' WHEN nw.code IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       od.name AS old_name, nw.name AS new_name
FROM nw FULL OUTER JOIN od ON nw.snapshot_no = od.snapshot_no AND nw.code = od.code
WHERE od.code IS NULL OR nw.code IS NULL OR od.name <> nw.name
