-- First delivery of every Kafka record identity.
SELECT seq, topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts
FROM (SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY seq) AS rn FROM tag_feed)
WHERE rn = 1
