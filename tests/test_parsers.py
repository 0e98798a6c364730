"""Odd texts that decoders must tell apart.  All messages are made up for the test."""

import pytest
from pyspark.sql import functions as F

from eventide.functions.text import split_keep_leading
from eventide.operators.ingest import decode_chat_messages, decode_tag_events, parse_record_keys, parse_tick_lines, parse_timed_words


def test_only_delimiters_split(spark):
    df = spark.createDataFrame([("a \r",), ("a \n",), (" a  b  ",)], "line string")
    assert [r[0] for r in df.select(split_keep_leading(F.col("line"), " ")).collect()] == [["a", "\r"], ["a", "\n"], ["", "a", "", "b"]]


@pytest.mark.parametrize(("line", "status"), [("1000\n,a", "rejected"), ("1000,\r", "kept"), ("1000,", "filtered")])
def test_timed_words(spark, line, status):
    assert parse_timed_words(spark.createDataFrame([(line,)], "line string")).first().status == status


@pytest.mark.parametrize(("line", "good"), [("1\ta\t0\r", False), ("1\t\r", True), ("1\ta\t0", True)])
def test_tick_lines(spark, line, good):
    assert (parse_tick_lines(spark.createDataFrame([(line,)], "line string")).first().reject_reason is None) == good


TAGS = {
    '{"eventTime":1}': "accepted",
    '{"eventTime":1}\n': "accepted",
    '{"eventTime":1}{"eventTime":2}': "rejected",
    '{"eventTime":1},{"eventTime":2}': "rejected",
    '{"eventTime":1} junk}': "rejected",
    '{"eventTime":1}}': "rejected",
    '{"eventTime":1,"x":{"a":1,"a":2}}': "accepted",
    '{"eventTime":"5\\n"}': "rejected",
    '{"eventTime":1,"allTagIds":"[1,2]"}': "rejected",
    '{"eventTime":1,"allTagIds":[1,"2"]}': "accepted",
}


def test_tag_bodies(spark):
    rows = [(i, 0, i, bytearray(body.encode())) for i, body in enumerate(TAGS)]
    feed = spark.createDataFrame(rows, "seq long, kafka_partition int, kafka_offset long, value binary").withColumn("kafka_ts", F.current_timestamp())
    got = {r.seq: r.outcome for r in decode_tag_events(feed).collect()}
    assert [got[i] for i in range(len(TAGS))] == list(TAGS.values())


CHATS = {'{"createTime":-5}': -5, '{"createTime":"5"}': 5, '{"createTime":"-5"}': None, '{"createTime":"+5"}': None, '{"createTime":"5\\n"}': None, '{"createTime":5} x': None}


def test_chat_times(spark):
    feed = spark.createDataFrame([(i, "t", 0, i, body) for i, body in enumerate(CHATS)], "seq long, topic string, kafka_partition int, kafka_offset long, value string")
    got = {r.seq: (r.create_time, r.reject_reason is None) for r in decode_chat_messages(feed.withColumn("kafka_ts", F.current_timestamp())).collect()}
    assert [got[i] for i in range(len(CHATS))] == [(t, t is not None) for t in CHATS.values()]


@pytest.mark.parametrize(("record", "text"), [("7.0", "7.0"), ("1.50", "1.50"), ("1e3", "1e3"), ("-0", "-0"), ('"\\"1e3"', '"1e3'), ('{"a":1.5}', '{"a":1.5}'), ('"a"', "a"), ("1" * 41, "1" * 41), ("true", "true"), ("null", None)])
def test_record_keys_keep_their_text(spark, record, text):
    got = parse_record_keys(spark.createDataFrame([('{"x": [-0, "5\\"1.0"], "record": %s, "record2": 1.50}' % record,)], "value string")).first()
    assert got.record == text and got.reject_reason is None


def test_repeated_keys_in_a_plain_session(spark):
    plain = spark.newSession()
    assert plain.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    got = parse_record_keys(plain.createDataFrame([('{"record": 1, "record": 2}',)], "value string")).first()
    assert (got.record, got.reject_reason) == ("2", None)
