"""Decoding and validation rules on small made-up log rows, including broken ones."""

from __future__ import annotations

import datetime as dt

from topup_analytics.operators import messages

TS = dt.datetime(2025, 6, 1, 10, 0, 0)


def _log(spark, values):
    rows = [("top-ups", 0, i, TS, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, ingest_ts timestamp, value string")


def _notice(**fields):
    base = {
        "serviceName": '"reChargeNotifyReq"',
        "bussinessRst": '"0000"',
        "chargefee": '"10.50"',
        "provinceCode": '"100"',
        "orderId": '"o1"',
        "requestId": '"20240101100500000"',
        "receiveNotifyTime": '"20240101100501500"',
    }
    base.update(fields)
    return "{" + ",".join(f'"{k}":{v}' for k, v in base.items() if v is not None) + "}"


def test_rejection_reasons_in_rule_order(spark):
    # Made-up messages, each broken in one way.
    values = [
        None,
        "",
        '{"serviceName":"reCh',
        '["reChargeNotifyReq"]',
        '{"bussinessRst":"0000"}',
        _notice(chargefee='"abc"'),
        _notice(chargefee='"NaN"'),
        _notice(chargefee='"1e30"'),
        _notice(requestId='"2024010110"'),
        _notice(receiveNotifyTime='"0"'),
        _notice(requestId='"20241301100500000"'),
        _notice(bussinessRst=None),
        '{"serviceName":"heartBeat"}',
        _notice(),
    ]
    got = {r.offset: r.reason for r in messages.rejected_messages(_log(spark, values)).collect()}
    assert got == {
        0: "bad_json",
        1: "bad_json",
        2: "bad_json",
        3: "bad_json",
        4: "missing_service",
        5: "bad_fee",
        6: "bad_fee",
        7: "bad_fee",
        8: "bad_request_id",
        9: "bad_timestamp",
        10: "bad_timestamp",
        11: "missing_result",
    }


def test_accepted_values(spark):
    values = [
        _notice(chargefee="10.50"),
        _notice(bussinessRst="0"),
        _notice(provinceCode=None),
        _notice(requestId='"20240101100501500123"', receiveNotifyTime='"20240101100501400"'),
        _notice(chargefee='"10.005"'),
    ]
    rows = {r.offset: r for r in messages.accepted_messages(_log(spark, values)).collect()}
    assert str(rows[0].amount) == "10.50" and rows[0].ok == 1 and rows[0].latency_ms == 1500
    assert rows[1].ok == 0 and str(rows[1].amount) == "0.00" and rows[1].latency_ms == 0
    assert rows[2].province_code is None
    assert rows[3].latency_ms == -100 and rows[3].req_minute == "05"
    assert str(rows[4].amount) == "10.01"


def test_literal_numbers_and_copies(spark):
    value = _notice(chargefee="29.850", bussinessRst="0")
    log = _log(spark, [value]).unionAll(_log(spark, [value]))
    rows = messages.json_decode(log).collect()
    assert len(rows) == 1
    assert rows[0].chargefee == "29.850" and rows[0].bussiness_rst == "0" and rows[0].is_object
