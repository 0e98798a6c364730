WITH offsets AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS n
  FROM (
    SELECT topic, kafka_partition, kafka_offset FROM tag_feed
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM chat_feed
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM code_feed)
  GROUP BY ALL)
SELECT topic, kafka_partition, sum(n)::BIGINT AS deliveries, count(*) AS records,
  count(*) FILTER (n > 1) AS redelivered, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
  max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing
FROM offsets GROUP BY topic, kafka_partition
