-- Original body of every accepted tag record.
WITH tb AS (SELECT seq, kafka_partition, kafka_offset, kafka_ts, value, try(decode(value)) AS txt FROM tag_feed),
tc AS (
  SELECT *, (value IS NULL OR (txt IS NOT NULL AND (regexp_full_match(txt, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') OR regexp_full_match(txt, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*null[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')))) AS nullrec,
         CASE WHEN json_valid(txt) AND regexp_matches(txt, '^[ \t\r\n]*\{') AND regexp_matches(txt, '\}[ \t\r\n]*$') THEN txt END AS vj
  FROM tb
),
td AS (
  SELECT *,
    CASE WHEN json_type(vj, '$.bizType') IN ('BIGINT', 'UBIGINT') OR (json_type(vj, '$.bizType') = 'VARCHAR' AND regexp_full_match(json_extract_string(vj, '$.bizType'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(vj, '$.bizType') AS INTEGER) END AS biz_type,
    CASE WHEN json_type(vj, '$.cityId') IN ('BIGINT', 'UBIGINT') OR (json_type(vj, '$.cityId') = 'VARCHAR' AND regexp_full_match(json_extract_string(vj, '$.cityId'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(vj, '$.cityId') AS INTEGER) END AS city_id,
    CASE WHEN json_type(vj, '$.vehicleId') IN ('BIGINT', 'UBIGINT') OR (json_type(vj, '$.vehicleId') = 'VARCHAR' AND regexp_full_match(json_extract_string(vj, '$.vehicleId'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(vj, '$.vehicleId') AS BIGINT) END AS vehicle_id,
    CASE WHEN json_type(vj, '$.eventTime') IN ('BIGINT', 'UBIGINT') OR (json_type(vj, '$.eventTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(vj, '$.eventTime'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(vj, '$.eventTime') AS BIGINT) END AS event_time_ms,
    CASE WHEN json_type(vj, '$.opStatus') IN ('BIGINT', 'UBIGINT') OR (json_type(vj, '$.opStatus') = 'VARCHAR' AND regexp_full_match(json_extract_string(vj, '$.opStatus'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(vj, '$.opStatus') AS INTEGER) END AS op_status,
    CASE WHEN json_type(vj, '$.tagId') IN ('BIGINT', 'UBIGINT') OR (json_type(vj, '$.tagId') = 'VARCHAR' AND regexp_full_match(json_extract_string(vj, '$.tagId'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(vj, '$.tagId') AS INTEGER) END AS tag_id,
    CASE WHEN json_type(vj, '$.tagType') IN ('BIGINT', 'UBIGINT') OR (json_type(vj, '$.tagType') = 'VARCHAR' AND regexp_full_match(json_extract_string(vj, '$.tagType'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(vj, '$.tagType') AS INTEGER) END AS tag_type,
    CASE WHEN json_type(vj, '$.eventType') IN ('BIGINT', 'UBIGINT') OR (json_type(vj, '$.eventType') = 'VARCHAR' AND regexp_full_match(json_extract_string(vj, '$.eventType'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(vj, '$.eventType') AS INTEGER) END AS event_type,
    CASE WHEN json_type(vj, '$.tagName') = 'VARCHAR' THEN json_extract_string(vj, '$.tagName')
         WHEN json_type(vj, '$.tagName') IN ('NULL') THEN NULL ELSE CAST(json_extract(vj, '$.tagName') AS VARCHAR) END AS tag_name,
    json_type(vj, '$.allTagIds') AS at_type,
    list_transform(CASE WHEN json_type(vj, '$.allTagIds') = 'ARRAY' THEN json_extract(vj, '$.allTagIds[*]') END,
      lambda e: CASE WHEN json_type(e) IN ('BIGINT', 'UBIGINT') OR (json_type(e) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '[+-]?[0-9]+'))
                THEN TRY_CAST(json_extract_string(e, '$') AS INTEGER) END) AS tag_vals
  FROM tc
),
te AS (
  SELECT *,
    CASE WHEN nullrec THEN 'null_record'
         WHEN txt IS NULL THEN 'rejected'
         WHEN vj IS NULL OR json_type(vj) <> 'OBJECT' THEN 'rejected'
         WHEN json_type(vj, '$.eventTime') IS NULL OR json_type(vj, '$.eventTime') = 'NULL' THEN 'rejected'
         WHEN (json_type(vj, '$.bizType') IS NOT NULL AND json_type(vj, '$.bizType') <> 'NULL' AND biz_type IS NULL) OR (json_type(vj, '$.cityId') IS NOT NULL AND json_type(vj, '$.cityId') <> 'NULL' AND city_id IS NULL) OR (json_type(vj, '$.vehicleId') IS NOT NULL AND json_type(vj, '$.vehicleId') <> 'NULL' AND vehicle_id IS NULL) OR (json_type(vj, '$.eventTime') IS NOT NULL AND json_type(vj, '$.eventTime') <> 'NULL' AND event_time_ms IS NULL) OR (json_type(vj, '$.opStatus') IS NOT NULL AND json_type(vj, '$.opStatus') <> 'NULL' AND op_status IS NULL) OR (json_type(vj, '$.tagId') IS NOT NULL AND json_type(vj, '$.tagId') <> 'NULL' AND tag_id IS NULL) OR (json_type(vj, '$.tagType') IS NOT NULL AND json_type(vj, '$.tagType') <> 'NULL' AND tag_type IS NULL) OR (json_type(vj, '$.eventType') IS NOT NULL AND json_type(vj, '$.eventType') <> 'NULL' AND event_type IS NULL) THEN 'rejected'
         WHEN at_type IS NOT NULL AND at_type <> 'NULL' AND (at_type <> 'ARRAY' OR list_bool_or(list_transform(tag_vals, lambda x: x IS NULL))) THEN 'rejected'
         ELSE 'accepted' END AS outcome
  FROM td
),
tags AS (
  SELECT seq, kafka_partition, kafka_offset, kafka_ts, outcome,
    CASE WHEN outcome = 'accepted' THEN biz_type END AS biz_type,
    CASE WHEN outcome = 'accepted' THEN city_id END AS city_id,
    CASE WHEN outcome = 'accepted' THEN vehicle_id END AS vehicle_id,
    CASE WHEN outcome = 'accepted' THEN event_time_ms END AS event_time_ms,
    CASE WHEN outcome = 'accepted' THEN op_status END AS op_status,
    CASE WHEN outcome = 'accepted' THEN tag_id END AS tag_id,
    CASE WHEN outcome = 'accepted' THEN tag_type END AS tag_type,
    CASE WHEN outcome = 'accepted' THEN event_type END AS event_type,
    CASE WHEN outcome = 'accepted' AND len(tag_vals) > 0 THEN tag_vals END AS all_tag_ids,
    CASE WHEN outcome = 'accepted' THEN tag_name END AS tag_name,
    CASE WHEN outcome <> 'null_record' THEN txt END AS content,
    CASE WHEN outcome = 'rejected' THEN 'rejected' END AS reject_reason
  FROM te
)
SELECT seq, content AS value FROM tags WHERE outcome = 'accepted'
