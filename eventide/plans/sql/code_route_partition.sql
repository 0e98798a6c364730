-- Dictionary entries and code probes with their CN route.
WITH dparsed AS (
  SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS t FROM dict_snapshots
),
dl AS (SELECT line_id, snapshot_no, loaded_at, line_no, t[1] AS code, t[2] AS name FROM dparsed WHERE len(t) >= 2)
SELECT 'dict' AS side, line_id AS id, code, CAST(CASE WHEN contains(code, 'CN') THEN 0 ELSE 1 END AS INTEGER) AS route FROM dl
UNION ALL
SELECT 'probe', seq, value, CAST(CASE WHEN coalesce(contains(value, 'CN'), false) THEN 0 ELSE 1 END AS INTEGER)
FROM code_feed WHERE topic = 'codes'
