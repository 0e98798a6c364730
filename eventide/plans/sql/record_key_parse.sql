-- The record field of code-keys probes as text.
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
)
SELECT seq, record, reject_reason FROM rk2
