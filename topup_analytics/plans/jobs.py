"""Batch jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the monitor's reports and views run over the whole archived log as
one batch, for backfills, audits and reruns.  They share the decode and
validation steps; a caller that needs several results from one folder should
persist :func:`accepted_messages` once and call the operator functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topup_analytics.config import MonitorConfig
from topup_analytics.operators import facts as fv
from topup_analytics.operators import analysis, health, messages, reports
from topup_analytics.plans.tables import MonitorTables
from topup_analytics.scratch import written
from topup_analytics.sinks import counters
from topup_analytics.sources.log import RECORD_KEY


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.accepted_messages(MonitorTables(data_dir).log(spark), MonitorConfig())


def _stored_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """These columns of the facts, written once, for results that read them several times."""
    return written(_facts(spark, data_dir).select("kind", *columns), "narrow-facts")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitorTables(data_dir).log(spark)


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitorTables(data_dir).dim(spark)


# ---- decoding and facts ----------------------------------------------------


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.json_decode(_log(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.rejected_messages(_log(spark, data_dir))


def notice_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.notice_filter(_log(spark, data_dir))


def request_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.request_filter(_log(spark, data_dir))


def notice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fv.notice_facts(_log(spark, data_dir))


def request_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fv.request_facts(_log(spark, data_dir))


def time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return fv.time_keys(_log(spark, data_dir))


def latency_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    return fv.latency_ms(_log(spark, data_dir))


def fee_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return fv.fee_parse(_log(spark, data_dir))


def success_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fv.success_measures(_log(spark, data_dir))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return fv.period_labels(_log(spark, data_dir))


# ---- dimension -------------------------------------------------------------


def province_dim_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per province code from the stored lines of the province file."""
    return _dim(spark, data_dir)


def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    named = reports.province_lookup(_facts(spark, data_dir), _dim(spark, data_dir))
    return named.select("topic", "partition", "offset", "province_code", "province")


def province_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_label(_facts(spark, data_dir), _dim(spark, data_dir))


# ---- reports ---------------------------------------------------------------


def notice_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.notice_daily_totals(_facts(spark, data_dir))


def notice_minute_of_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.notice_minute_of_hour(_facts(spark, data_dir))


def notice_province_hour_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.notice_province_hour_failures(_facts(spark, data_dir), _dim(spark, data_dir))


def notice_province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.notice_province_totals(_facts(spark, data_dir))


def notice_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.notice_hourly_volume(_facts(spark, data_dir))


def notice_minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.notice_minute_trend(_facts(spark, data_dir))


def notice_province_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = reports.notice_province_totals(_facts(spark, data_dir))
    return reports.rank_provinces(written(totals, "province-totals"))


def notice_province_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.notice_province_top10(_facts(spark, data_dir), _dim(spark, data_dir))


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.success_rate(_facts(spark, data_dir))


def counter_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counter_narrowing(_facts(spark, data_dir))


def request_province_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.request_province_failures(_facts(spark, data_dir))


def request_fail_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.request_fail_top3(_facts(spark, data_dir), _dim(spark, data_dir))


def request_daily_fail_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.request_daily_fail_top3(_facts(spark, data_dir), _dim(spark, data_dir))


def request_province_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.request_province_minute(_facts(spark, data_dir), _dim(spark, data_dir))


def request_province_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.request_province_hour(_facts(spark, data_dir), _dim(spark, data_dir))


def failure_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_measures(_facts(spark, data_dir))


# ---- analyses --------------------------------------------------------------


def request_notice_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.request_notice_match(_facts(spark, data_dir))


def orphan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.orphan_requests(_stored_facts(spark, data_dir, *RECORD_KEY, "order_id", "req_date", "ok"))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.duplicate_messages(_log(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.late_arrival_profile(_facts(spark, data_dir))


def offset_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = MonitorTables(data_dir)
    return analysis.offset_lag_report(tables.log(spark), tables.commits(spark))


def province_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.province_daily_scorecard(_facts(spark, data_dir), _dim(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.hour_of_day_profile(_facts(spark, data_dir))


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = messages.accepted_messages(_log(spark, data_dir), MonitorConfig())
    return analysis.failure_code_breakdown(facts)


def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = _stored_facts(spark, data_dir, *RECORD_KEY, "req_date", "order_id", "ok", "latency_ms")
    return analysis.latency_outliers(facts)


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.latency_quantiles(_facts(spark, data_dir))


def approx_daily_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_daily_distinct_orders(_facts(spark, data_dir))


def approx_province_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_province_heavy_hitters(_stored_facts(spark, data_dir, "province_code"))


def dedup_order_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.dedup_order_daily_totals(_facts(spark, data_dir))


def sliding_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.sliding_success_rate(_facts(spark, data_dir))


def late_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.late_hourly_volume(_facts(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.hourly_volume_forecast(_stored_facts(spark, data_dir, "province_code", "req_date", "req_hour"))


# ---- health of gateways, reports and counters --------------------------------


def failure_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.failure_rate_alerts(_facts(spark, data_dir))


def province_silence_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.province_silence_periods(_stored_facts(spark, data_dir, "province_code", "start_ts", "ok"))


def daily_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.daily_report_restatement(_facts(spark, data_dir))


def province_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.province_latency_profile(_facts(spark, data_dir))


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return counters.reconcile_counters(MonitorTables(data_dir).counters(spark), _facts(spark, data_dir))
