"""Decoding of unusual messages, with worked-out results; the messages are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from topup_analytics.functions import messages, money, stamps
from topup_analytics.sinks.store import BatchTableStore
from topup_analytics.sources.positions import starting_offsets_json


def test_text_behind_the_object_is_no_object(spark):
    good = ['{"orderId":"1"}', ' {"orderId":"a}b"} ', '{"orderId":"1","extInfo":{"x":{"y":1}}}']
    bad = ['{"orderId":"1"} junk', '{"orderId":"1"}{"orderId":"2"}', '{"orderId":"1"},{"orderId":"2"}', "[]", "", None]
    df = spark.createDataFrame([(v, v in good) for v in good + bad], "value string, want boolean")
    got = df.select("value", "want", messages.is_object(F.col("value"), messages.parse_message(F.col("value"))).alias("got"))
    assert got.where("NOT (want <=> got)").collect() == []


def test_fee_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("10\n",), ("10",), ("12345678901234.565",)], "fee string")
    assert [str(r[0]) for r in df.select(money.parse_fee(F.col("fee"))).collect()] == ["None", "10.00", "12345678901234.57"]


def test_numbers_are_read_as_written(spark):
    fees = {
        '{"chargefee":29.850}': "29.850",
        '{"extInfo":{"chargefee":29.85},"chargefee" : 29.850 }': "29.850",
        '{"chargefee":-0}': "-0",
        '{"chargefee":1234567890123456.78,"orderId":"1"}': "1234567890123456.78",
        '{"chargefee":12345678901234.565}': "12345678901234.565",
        '{"chargefee":1E+2}': "1E+2",
        '{"extInfo":{"chargefee":5}}': None,
        '{"orderId":"\\"chargefee\\":5,"}': None,
        '{"chargefee":05}': None,
    }
    df = spark.createDataFrame(list(fees.items()), "value string, want string")
    parsed = df.select("value", "want", messages.parse_message(F.col("value"))["chargefee"].alias("got"))
    assert parsed.where("NOT (want <=> got)").collect() == []


def test_long_fees_keep_their_cents(spark):
    df = spark.createDataFrame([('{"chargefee":1234567890123456.78}',), ('{"chargefee":12345678901234.565}',)], "value string")
    fee = money.parse_fee(messages.parse_message(F.col("value"))["chargefee"])
    assert [str(r[0]) for r in df.select(fee).collect()] == ["1234567890123456.78", "12345678901234.57"]


def test_stamps_are_utc_in_any_session(spark):
    want = int(datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc).timestamp() * 1000) + 7
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("20250309023000007",)], "s string")
        assert df.select(stamps.stamp_millis(F.col("s"))).first()[0] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_replay_clears_the_batch(spark, scratch_dir):
    store = BatchTableStore(spark, scratch_dir)
    rows = spark.range(3)
    store.write("t", rows, 0)
    store.write("t", rows, 1)
    store.write("t", rows.where("id < 0"), 1)
    assert store.read("t").groupBy("batch_id").count().collect() == [(0, 3)]


def test_starting_offsets_name_every_partition(spark):
    stored = spark.createDataFrame([("top-up", 1, 70)], "topic string, partition int, next_offset long")
    assert starting_offsets_json(stored, {"top-up": 3}) == '{"top-up": {"0": -1, "1": 70, "2": -1}}'
