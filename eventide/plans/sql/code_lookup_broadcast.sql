-- Each codes probe against the dictionary after all polls.
WITH dparsed AS (
  SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS t FROM dict_snapshots
),
dl AS (SELECT line_id, snapshot_no, loaded_at, line_no, t[1] AS code, t[2] AS name FROM dparsed WHERE len(t) >= 2),
cur AS (SELECT code, arg_max(name, (loaded_at, snapshot_no, line_no)) AS name FROM dl GROUP BY code)
SELECT p.seq, p.value AS code, CASE WHEN p.value = '' THEN 'no match' ELSE coalesce(c.name, 'no match') END AS result
FROM (SELECT * FROM code_feed WHERE topic = 'codes') p LEFT JOIN cur c ON c.code = p.value
