-- Room, result, type and creation time of every chat callback.
WITH cj AS (
  SELECT seq, topic, kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN json_valid(value) THEN value END AS value,
         (value IS NULL OR regexp_full_match(value, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AS blank,
         (json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' AND regexp_matches(value, '^[ \t\r\n]*\{') AND regexp_matches(value, '\}[ \t\r\n]*$')) AS obj
  FROM chat_feed
),
cj2 AS (
  SELECT *, CASE WHEN blank THEN NULL WHEN NOT coalesce(obj, false) THEN 'not an object'
                 WHEN json_type(value, '$.createTime') IN ('BIGINT', 'UBIGINT') THEN NULL
                 WHEN json_type(value, '$.createTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.createTime'), '[0-9]+')
                      AND TRY_CAST(json_extract_string(value, '$.createTime') AS BIGINT) IS NOT NULL THEN NULL
                 WHEN json_type(value, '$.createTime') IS NULL OR json_type(value, '$.createTime') = 'NULL' THEN NULL
                 ELSE 'bad createTime' END AS reject_reason
  FROM cj
),
msgs AS (
  SELECT seq, topic, kafka_partition, kafka_offset, kafka_ts, reject_reason,
    CASE WHEN NOT blank AND reject_reason IS NULL THEN
      CASE json_type(value, '$.chatroomId') WHEN 'VARCHAR' THEN json_extract_string(value, '$.chatroomId') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.chatroomId') AS VARCHAR) END END AS chatroom_id,
    CASE WHEN NOT blank AND reject_reason IS NULL THEN
      CASE json_type(value, '$.handleResult') WHEN 'VARCHAR' THEN json_extract_string(value, '$.handleResult') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.handleResult') AS VARCHAR) END END AS handle_result,
    CASE WHEN NOT blank AND reject_reason IS NULL THEN
      CASE json_type(value, '$.msgType') WHEN 'VARCHAR' THEN json_extract_string(value, '$.msgType') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.msgType') AS VARCHAR) END END AS msg_type,
    CASE WHEN NOT blank AND reject_reason IS NULL THEN TRY_CAST(json_extract_string(value, '$.createTime') AS BIGINT) END AS create_time
  FROM cj2
)
SELECT seq, kafka_ts, chatroom_id, handle_result, msg_type, create_time, reject_reason FROM msgs
