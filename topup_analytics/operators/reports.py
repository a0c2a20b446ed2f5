"""The monitor's reports over normalised facts.

Each report is a keyed sum: Spark aggregates partially inside every task and
only the partial sums cross the shuffle, so a province carrying a large share
of all rows costs one row per task, not one per message.  A group exists only
when it has an input row; no gaps are filled.

Inputs are frames of :func:`topup_analytics.operators.messages.accepted_messages`
(``facts``) and the province dimension (``dim``).  Measure names:
``order_count`` = messages, ``success_count`` = successes, ``fail_count`` =
failures, ``success_amount`` = exact sum of success amounts,
``success_latency_ms`` = sum of success latencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.config import MonitorConfig
from topup_analytics.functions import labels
from topup_analytics.functions.money import SUM_TYPE, truncate_to_long
from topup_analytics.operators import ranking
from topup_analytics.operators.facts import notices, requests
from topup_analytics.operators.lookup import name_provinces


def order_count() -> Column:
    return F.count(F.lit(1)).alias("order_count")


def success_count() -> Column:
    return F.sum("ok").cast("bigint").alias("success_count")


def fail_count() -> Column:
    return F.sum(1 - F.col("ok")).cast("bigint").alias("fail_count")


def success_amount() -> Column:
    return F.sum("amount").cast(SUM_TYPE).alias("success_amount")


def success_latency() -> Column:
    return F.sum("latency_ms").cast("bigint").alias("success_latency_ms")


def ratio(numerator: str, denominator: str) -> Column:
    """Unrounded fraction as a double."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def percent_half_up(numerator: str, denominator: str) -> Column:
    """``100 * n / d`` rounded half-up to one decimal, computed in integers (no float ties)."""
    tenths = F.expr(f"(2000 * bigint({numerator}) + {denominator}) div (2 * bigint({denominator}))")
    return (tenths.cast("decimal(20,0)") / 10).cast("decimal(4,1)")


# ---- notices ---------------------------------------------------------------


def notice_daily_totals(facts: DataFrame) -> DataFrame:
    """Per start date: orders, successes, success amount and summed success latency."""
    return notices(facts).groupBy("req_date").agg(
        order_count(), success_count(), success_amount(), success_latency()
    )


def notice_minute_of_hour(facts: DataFrame) -> DataFrame:
    """Per date and minute of the hour, all hours merged (10:05 and 11:05 share a row)."""
    return notices(facts).groupBy("req_date", "req_minute").agg(order_count(), success_count())


def province_lookup(facts: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Every valid notice named before grouping; all unknown codes share one label."""
    return name_provinces(notices(facts), dim, cfg)


def notice_province_hour_failures(
    facts: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None
) -> DataFrame:
    """Per date, province *name* and hour: failed notices (groups without failures kept)."""
    named = province_lookup(facts, dim, cfg)
    return named.groupBy("req_date", "province", "req_hour").agg(fail_count())


def notice_province_totals(facts: DataFrame) -> DataFrame:
    """Per province code, no time key: orders and successes."""
    return notices(facts).groupBy("province_code").agg(order_count(), success_count())


def notice_hourly_volume(facts: DataFrame) -> DataFrame:
    """Per date and hour: successes and their amount."""
    return notices(facts).groupBy("req_date", "req_hour").agg(success_count(), success_amount())


def notice_minute_trend(facts: DataFrame) -> DataFrame:
    """A true per-minute series: per date, hour and minute, orders and successes."""
    return notices(facts).groupBy("req_date", "req_hour", "req_minute").agg(
        order_count(), success_count()
    )


def rank_provinces(totals: DataFrame) -> DataFrame:
    """Every province code numbered by orders descending, ties by code.

    ``totals`` (see :func:`notice_province_totals`) is read twice; give a stored table where the facts are dear.
    """
    ranked = ranking.rank_all(totals, "order_count", "province_code")
    return ranked.select("rank", "province_code", "order_count", "success_count")


def success_rate(facts: DataFrame) -> DataFrame:
    """Unrounded notice success rate per province code."""
    return notice_province_totals(facts).withColumn(
        "success_rate", ratio("success_count", "order_count")
    )


def rank_with_rates(totals: DataFrame, dim: DataFrame, k: int, cfg: MonitorConfig | None = None) -> DataFrame:
    """Top ``k`` of per-code notice totals with names, success rate and percent."""
    best = ranking.top_k(totals, "order_count", "province_code", k)
    named = name_provinces(best, dim, cfg)
    return named.select(
        "rank",
        "province_code",
        "province",
        "order_count",
        "success_count",
        ratio("success_count", "order_count").alias("success_rate"),
        percent_half_up("success_count", "order_count").alias("success_pct"),
    )


def notice_province_top10(facts: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """The k codes with most notices, with name, successes, success rate and rank."""
    cfg = cfg or MonitorConfig()
    return rank_with_rates(notice_province_totals(facts), dim, cfg.top_provinces, cfg)


def counter_narrowing(facts: DataFrame) -> DataFrame:
    """Daily totals as whole-number counter values; money truncated once, after the exact sum."""
    daily = notice_daily_totals(facts)
    return daily.select(
        "req_date",
        F.col("order_count").alias("total"),
        F.col("success_count").alias("success"),
        truncate_to_long(F.col("success_amount")).alias("money"),
        F.col("success_latency_ms").alias("time"),
    )


# ---- requests --------------------------------------------------------------


def request_province_failures(facts: DataFrame) -> DataFrame:
    """Per province code, no time key: failed requests (0 kept)."""
    return requests(facts).groupBy("province_code").agg(fail_count())


def request_fail_top3(facts: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """The k codes with most failed requests; zero-failure codes are eligible."""
    cfg = cfg or MonitorConfig()
    best = ranking.top_k(request_province_failures(facts), "fail_count", "province_code", cfg.top_failing)
    return name_provinces(best, dim, cfg).select("rank", "province_code", "province", "fail_count")


def request_daily_fail_top3(facts: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Per date, the k codes with most failed requests, with failure rate and rank."""
    cfg = cfg or MonitorConfig()
    daily = requests(facts).groupBy("req_date", "province_code").agg(order_count(), fail_count())
    best = ranking.top_k_per_group(daily, ["req_date"], "fail_count", "province_code", cfg.top_failing)
    return name_provinces(best, dim, cfg).select(
        "req_date",
        "rank",
        "province_code",
        "province",
        "order_count",
        "fail_count",
        ratio("fail_count", "order_count").alias("fail_rate"),
    )


def request_province_minute(facts: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Per code and start minute: successes and amount, named after grouping."""
    grouped = requests(facts).groupBy("province_code", "req_date", "req_hour", "req_minute").agg(
        success_count(), success_amount()
    )
    period = labels.minute_label(F.col("req_date"), F.col("req_hour"), F.col("req_minute"))
    return name_provinces(grouped, dim, cfg).select(
        "province_code", "province", period.alias("period"), "success_count", "success_amount"
    )


def request_province_hour(facts: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Per code and start hour: successes and amount, named after grouping."""
    grouped = requests(facts).groupBy("province_code", "req_date", "req_hour").agg(
        success_count(), success_amount()
    )
    period = labels.hour_label(F.col("req_date"), F.col("req_hour"))
    return name_provinces(grouped, dim, cfg).select(
        "province_code", "province", period.alias("period"), "success_count", "success_amount"
    )


# ---- both kinds ------------------------------------------------------------


def province_label(facts: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Every distinct code of valid messages (NULL included) with its name or the unknown label."""
    codes = facts.select("province_code").distinct()
    return name_provinces(codes, dim, cfg).select("province_code", "province")


def failure_measures(facts: DataFrame) -> DataFrame:
    """Per kind and date: orders, successes and failures."""
    return facts.groupBy("kind", "req_date").agg(order_count(), success_count(), fail_count())
