-- JSON probes looked up as of arrival; rejected probes get null.
WITH rk0 AS (SELECT seq, arrival_ts, CASE WHEN json_valid(value) THEN value END AS value FROM code_feed WHERE topic = 'code-keys'),
rk AS (
  SELECT seq, arrival_ts, value,
         CASE WHEN value IS NULL OR json_type(value) <> 'OBJECT'
                   OR NOT regexp_matches(value, '^[ \t\r\n]*\{') OR NOT regexp_matches(value, '\}[ \t\r\n]*$') THEN 'not an object'
              WHEN json_type(value, '$.record') IS NULL THEN 'record missing' END AS reject_reason
  FROM rk0
),
rk2 AS (
  SELECT seq, arrival_ts, reject_reason,
         CASE WHEN reject_reason IS NULL THEN
              CASE json_type(value, '$.record') WHEN 'VARCHAR' THEN json_extract_string(value, '$.record')
                   WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.record') AS VARCHAR) END END AS record
  FROM rk
),
probes AS (SELECT seq, record AS code, arrival_ts, reject_reason FROM rk2),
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
SELECT seq, code AS record,
       CASE WHEN reject_reason IS NOT NULL THEN NULL WHEN code IS NULL OR code = '' THEN 'no match' ELSE coalesce(name, 'no match') END AS result,
       reject_reason
FROM lk
