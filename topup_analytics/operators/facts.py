"""Per-record views of the normalised facts: the columns each consumer needs.

All of them start from :func:`accepted_messages` (or, for the views that also
cover invalid top-ups, from :func:`top_up_messages`) and only project, so
Catalyst prunes what a view does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.config import MonitorConfig
from topup_analytics.functions import labels
from topup_analytics.functions import stamps
from topup_analytics.operators.messages import (
    NOTICE,
    REQUEST,
    accepted_messages,
    top_up_messages,
)
from topup_analytics.sources.log import RECORD_KEY

TIME_KEYS = ["req_date", "req_hour", "req_minute"]


def notices(accepted: DataFrame) -> DataFrame:
    """Valid notices of an accepted-messages frame."""
    return accepted.where(F.col("kind") == NOTICE)


def requests(accepted: DataFrame) -> DataFrame:
    """Valid requests of an accepted-messages frame."""
    return accepted.where(F.col("kind") == REQUEST)


def notice_facts(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """One fact per valid notice, with success amount and success latency."""
    return notices(accepted_messages(log, cfg)).select(
        *RECORD_KEY,
        *TIME_KEYS,
        "province_code",
        "order_id",
        "ok",
        "amount",
        "latency_ms",
    )


def request_facts(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """One fact per valid request, with success amount."""
    return requests(accepted_messages(log, cfg)).select(
        *RECORD_KEY, *TIME_KEYS, "province_code", "order_id", "ok", "amount"
    )


def time_keys(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Date, hour and minute cut from ``requestId`` of every top-up with a 12-character id."""
    rid = F.col("request_id")
    return (
        top_up_messages(log, cfg)
        .where(F.length(rid) >= 12)
        .select(
            *RECORD_KEY,
            stamps.date_key(rid).alias("req_date"),
            stamps.hour_key(rid).alias("req_hour"),
            stamps.minute_key(rid).alias("req_minute"),
        )
        .dropDuplicates(RECORD_KEY)
    )


def latency_ms(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Processing time of every valid notice, failed ones included."""
    accepted = top_up_messages(log, cfg).where(
        (F.col("kind") == NOTICE) & F.col("reason").isNull()
    )
    return accepted.select(
        *RECORD_KEY,
        (F.unix_millis("end_ts") - F.unix_millis("start_ts")).alias("latency_ms"),
    ).dropDuplicates(RECORD_KEY)


def fee_parse(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Fee of every notice or request as an exact amount, NULL when unusable."""
    return (
        top_up_messages(log, cfg)
        .select(*RECORD_KEY, F.col("fee"))
        .dropDuplicates(RECORD_KEY)
    )


def success_measures(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Success flag, success amount and success latency per valid message."""
    return accepted_messages(log, cfg).select(
        *RECORD_KEY, "kind", "ok", "amount", "latency_ms"
    )


def period_labels(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Minute and hour labels and the counter hash keys and field of every valid message."""
    d, h, m = F.col("req_date"), F.col("req_hour"), F.col("req_minute")
    return accepted_messages(log, cfg).select(
        *RECORD_KEY,
        labels.minute_label(d, h, m).alias("minute_label"),
        labels.hour_label(d, h).alias("hour_label"),
        labels.daily_key(d).alias("daily_key"),
        labels.minute_key(d).alias("minute_key"),
        labels.minute_field("total", m).alias("minute_field"),
    )
