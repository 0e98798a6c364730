-- Merged dictionary: final name, first poll and start of the final name's run.
WITH dparsed AS (
  SELECT *, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS t FROM dict_snapshots
),
dl AS (SELECT line_id, snapshot_no, loaded_at, line_no, t[1] AS code, t[2] AS name FROM dparsed WHERE len(t) >= 2),
pf AS (SELECT code, snapshot_no, min(loaded_at) AS loaded_at, arg_max(name, line_no) AS name FROM dl GROUP BY code, snapshot_no),
o AS (SELECT *, last_value(name) OVER (PARTITION BY code ORDER BY loaded_at, snapshot_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final,
             lead(snapshot_no) OVER (PARTITION BY code ORDER BY loaded_at, snapshot_no) AS nxt
      FROM pf)
SELECT code, any_value(final) AS name,
       arg_min(snapshot_no, (loaded_at, snapshot_no)) AS first_snapshot_no,
       coalesce(arg_max(nxt, (loaded_at, snapshot_no)) FILTER (WHERE name <> final), arg_min(snapshot_no, (loaded_at, snapshot_no))) AS changed_snapshot_no
FROM o GROUP BY code
