-- Each codes probe with the dictionary name valid at its arrival.
WITH probes AS (SELECT seq, value AS code, arrival_ts FROM code_feed WHERE topic = 'codes'),
dparsed AS (
  SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS t FROM dict_snapshots
),
dl AS (SELECT line_id, snapshot_no, loaded_at, line_no, t[1] AS code, t[2] AS name FROM dparsed WHERE len(t) >= 2),
latest AS (
  SELECT code, loaded_at, arg_max(name, (snapshot_no, line_no)) AS name FROM dl GROUP BY code, loaded_at
),
lk AS (
  SELECT p.*, d.name
  FROM probes p ASOF LEFT JOIN latest d ON p.code = d.code AND p.arrival_ts >= d.loaded_at
)
SELECT seq, code, CASE WHEN code = '' THEN 'no match' ELSE coalesce(name, 'no match') END AS result FROM lk
