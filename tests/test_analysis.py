"""Analyses whose results carry a tolerance or no fixed answer, checked against exact brute force."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from topup_analytics.operators import analysis, messages
from topup_analytics.operators.sql_statements import sql_statement
from topup_analytics.plans import jobs
from topup_analytics.plans.tables import MonitorTables


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    return duck_connection(odd_dir)


def _exact(duck, body: str) -> dict:
    sql = sql_statement("notice_facts").rsplit("\nSELECT", 1)[0] + "\n" + body
    return {r[0]: r[1:] for r in duck.sql(sql).fetchall()}


def test_distinct_orders_within_two_percent(spark, odd_dir, duck):
    exact = _exact(duck, "SELECT req_date, count(DISTINCT order_id) FROM notices GROUP BY req_date")
    got = {r["req_date"]: r["distinct_orders"] for r in jobs.approx_daily_distinct_orders(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for day, (n,) in exact.items():
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)


def test_latency_quantiles_rank_within_one_percent(spark, odd_dir, duck):
    rows = jobs.latency_quantiles(spark, odd_dir).collect()
    lat = _exact(duck, "SELECT req_date, list(latency_ms ORDER BY latency_ms) FROM notices WHERE ok = 1 GROUP BY req_date")
    assert {r["req_date"] for r in rows} == set(lat)
    for r in rows:
        values = lat[r["req_date"]][0]
        n = len(values)
        assert r["success_count"] == n
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (col, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r["req_date"], col)


def test_heavy_hitters_bounds(spark, odd_dir, duck):
    counts = _exact(duck, "SELECT province_code, count(*) FROM notices GROUP BY province_code")
    total = sum(c for (c,) in counts.values())
    got = {r["province_code"]: r["est_count"] for r in jobs.approx_province_heavy_hitters(spark, odd_dir).collect()}
    for code, (c,) in counts.items():
        if c >= 0.051 * total:
            assert code in got
        if c < 0.049 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code][0]) <= 0.001 * total


def test_forecast_beats_naive_on_held_out_day(spark, odd_dir):
    """Squared error on the last day, held out, is below that of repeating the day before."""
    facts = messages.accepted_messages(MonitorTables(odd_dir).log(spark))
    last = facts.where(F.col("kind") == "notice").select(F.max("req_date")).first()[0]
    history = facts.where(F.col("req_date") < last)
    forecast = analysis.hourly_volume_forecast(history)
    assert forecast.select("forecast_date").distinct().first()[0] == last
    actual = (
        facts.where((F.col("kind") == "notice") & (F.col("req_date") == last))
        .groupBy("province_code", "req_hour")
        .count()
    )
    before = history.select(F.max("req_date")).first()[0]
    naive = (
        history.where((F.col("kind") == "notice") & (F.col("req_date") == before))
        .groupBy("province_code", "req_hour")
        .agg(F.count(F.lit(1)).alias("naive"))
    )
    joined = (
        forecast.join(actual, ["province_code", "req_hour"], "full")
        .join(naive, ["province_code", "req_hour"], "full")
        .fillna(0)
    )
    err = joined.select(F.sum((F.col("forecast_orders") - F.col("count")) ** 2)).first()[0]
    naive_err = joined.select(F.sum((F.col("naive") - F.col("count")) ** 2)).first()[0]
    assert err < naive_err
