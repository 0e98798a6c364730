-- Status, time and word of every timed word line.
WITH parsed AS (
  SELECT seq, received_at, line, f,
         CASE WHEN line IS NULL OR line = '' OR len(f) <> 2 THEN 'filtered'
              WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'rejected'
              ELSE 'kept' END AS status
  FROM (SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) AS f FROM timed_words)
)
SELECT seq, status,
       CASE WHEN status = 'kept' THEN CAST(f[1] AS BIGINT) END AS ts_ms,
       CASE WHEN status = 'kept' THEN f[2] END AS word
FROM parsed
