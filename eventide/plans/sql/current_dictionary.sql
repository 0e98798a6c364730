-- Each code's latest name after all polls.
WITH dparsed AS (
  SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS t FROM dict_snapshots
),
dl AS (SELECT line_id, snapshot_no, loaded_at, line_no, t[1] AS code, t[2] AS name FROM dparsed WHERE len(t) >= 2)
SELECT code, arg_max(name, (loaded_at, snapshot_no, line_no)) AS name,
       arg_max(snapshot_no, (loaded_at, snapshot_no, line_no)) AS snapshot_no,
       arg_max(line_no, (loaded_at, snapshot_no, line_no)) AS line_no
FROM dl GROUP BY code
