-- Code and name of every dictionary line, or a reject reason.
WITH dparsed AS (
  SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS t FROM dict_snapshots
),
dl AS (SELECT line_id, snapshot_no, loaded_at, line_no, t[1] AS code, t[2] AS name FROM dparsed WHERE len(t) >= 2)
SELECT line_id, snapshot_no, line_no,
       CASE WHEN len(t) >= 2 THEN t[1] END AS code,
       CASE WHEN len(t) >= 2 THEN t[2] END AS name,
       CASE WHEN len(t) >= 2 THEN NULL ELSE 'fewer than two tokens' END AS reject_reason
FROM dparsed
