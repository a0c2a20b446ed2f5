"""Analyses of the top-up log beyond the monitor's fixed reports.

Matching requests to notices, finding resends and late arrivals, side-by-side
province scorecards, hour-of-day profiles, failure codes, latency outliers and
quantiles, distinct-order estimates, heavy-hitter provinces and an hourly
volume forecast.  All are distributed aggregations and joins; where a result
needs a per-group statistic (a percentile, a total), it is computed as its own
small aggregate and joined back instead of collecting a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup_analytics.config import MonitorConfig
from topup_analytics.operators import reports
from topup_analytics.operators.facts import notices, requests
from topup_analytics.operators.lookup import checked_broadcast, name_provinces
from topup_analytics.operators.messages import NOTICE, REQUEST
from topup_analytics.sources.log import RECORD_KEY, distinct_records
from topup_analytics.sources.positions import latest_positions

HOUR_MS = 3_600_000


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# ---- requests against notices ---------------------------------------------


def request_notice_match(facts: DataFrame) -> DataFrame:
    """Per non-null order id: valid requests and notices, and the successes of each side."""
    is_req, is_note = F.col("kind") == REQUEST, F.col("kind") == NOTICE
    ok = F.col("ok") == 1
    return (
        facts.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            _count_if(is_req).alias("requests"),
            _count_if(is_note).alias("notices"),
            _count_if(is_req & ok).alias("request_successes"),
            _count_if(is_note & ok).alias("notice_successes"),
        )
    )


def orphan_requests(facts: DataFrame) -> DataFrame:
    """Valid requests whose order id is NULL or has no valid notice.

    The notice side is reduced to its distinct order ids before the anti join,
    so the join moves one row per order rather than every notice.
    """
    notice_orders = notices(facts).where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return (
        requests(facts)
        .join(notice_orders, on="order_id", how="left_anti")
        .select(*RECORD_KEY, "order_id", "req_date", "ok")
    )


# ---- the log itself ----------------------------------------------------------


def duplicate_messages(log: DataFrame) -> DataFrame:
    """Values produced at two or more positions, with their first position and copy count."""
    values = distinct_records(log.select(*RECORD_KEY, "value")).where(
        F.col("value").isNotNull() & (F.col("value") != "")
    )
    first = F.min(F.struct("partition", "offset", "topic"))
    grouped = values.groupBy("value").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_first.topic").alias("first_topic"),
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
    )


def lag_ms(ingest_ts: str = "ingest_ts", start_ts: str = "start_ts") -> F.Column:
    """Arrival minus start in milliseconds, truncated toward zero."""
    return F.expr(f"(unix_micros({ingest_ts}) - unix_micros({start_ts})) div 1000")


def late_arrival_profile(facts: DataFrame) -> DataFrame:
    """Per kind and start date: messages, those arriving an hour or more late, and the longest delay."""
    with_lag = facts.withColumn("_lag", lag_ms())
    return with_lag.groupBy("kind", "req_date").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("_lag") >= HOUR_MS).alias("late_records"),
        F.max("_lag").alias("max_lag_ms"),
    )


def offset_lag_report(log: DataFrame, commits: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Per log partition: end of the log, the group's stored position and the records still to read."""
    cfg = cfg or MonitorConfig()
    positions = checked_broadcast(
        latest_positions(commits, cfg.group_id).withColumnRenamed("next_offset", "committed_offset"),
        cfg.broadcast_row_limit,
    )
    offsets = distinct_records(log.select(*RECORD_KEY))
    joined = offsets.join(positions, on=["topic", "partition"], how="left")
    pending = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.first("committed_offset", ignorenulls=True).alias("committed_offset"),
        _count_if(pending).alias("pending_records"),
    )


# ---- provinces and hours -------------------------------------------------------


def province_daily_scorecard(facts: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Per start date and code: notice and request measures side by side, with the province name."""
    is_note, is_req = F.col("kind") == NOTICE, F.col("kind") == REQUEST
    grouped = facts.groupBy("req_date", "province_code").agg(
        _count_if(is_note).alias("notice_orders"),
        F.sum(F.when(is_note, F.col("ok")).otherwise(0)).cast("bigint").alias("notice_successes"),
        F.sum(F.when(is_note, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)")))
        .cast("decimal(28,2)")
        .alias("notice_amount"),
        _count_if(is_req).alias("request_orders"),
        _count_if(is_req & (F.col("ok") == 0)).alias("request_failures"),
    )
    return name_provinces(grouped, dim, cfg).select(
        "req_date",
        "province_code",
        "province",
        "notice_orders",
        "notice_successes",
        "notice_amount",
        "request_orders",
        "request_failures",
    )


def hour_of_day_profile(facts: DataFrame) -> DataFrame:
    """Per hour of day over all dates: notices, successes and mean success latency."""
    grouped = notices(facts).groupBy("req_hour").agg(
        reports.order_count(), reports.success_count(), reports.success_latency()
    )
    return grouped.select(
        "req_hour",
        "order_count",
        "success_count",
        reports.ratio("success_latency_ms", "success_count").alias("mean_success_latency_ms"),
    )


def failure_code_breakdown(facts: DataFrame) -> DataFrame:
    """Failed valid messages per kind and exact result code."""
    return (
        facts.where(F.col("ok") == 0)
        .groupBy("kind", F.col("result_code"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


# ---- latency -------------------------------------------------------------------


def daily_latency_p99(facts: DataFrame) -> DataFrame:
    """Per date, the nearest-rank 99th percentile of successful notice latency.

    Exact: latencies are first counted per (date, value), so the running count
    per date runs over distinct values only, and the percentile is the smallest
    value whose running count reaches 99% of the date's successes.
    """
    ok = notices(facts).where(F.col("ok") == 1)
    per_value = ok.groupBy("req_date", "latency_ms").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("req_date").orderBy("latency_ms")
    totals = Window.partitionBy("req_date")
    cumulative = per_value.select(
        "req_date",
        "latency_ms",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(totals).alias("_total"),
    )
    return (
        cumulative.where(F.col("_cum") * 100 >= F.col("_total") * 99)
        .groupBy("req_date")
        .agg(F.min("latency_ms").alias("day_p99_ms"))
    )


def latency_outliers(facts: DataFrame) -> DataFrame:
    """Successful notices with a negative latency or one above their date's 99th percentile."""
    p99 = checked_broadcast(daily_latency_p99(facts), 1_000_000)
    ok = notices(facts).where(F.col("ok") == 1)
    return (
        ok.join(p99, on="req_date", how="inner")
        .where((F.col("latency_ms") < 0) | (F.col("latency_ms") > F.col("day_p99_ms")))
        .select(*RECORD_KEY, "req_date", "order_id", "latency_ms", "day_p99_ms")
    )


def latency_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: successes and approximate median, 90th and 99th percentile latency.

    ``percentile_approx`` keeps a mergeable sketch per group, so a date of any
    size costs bounded memory; ``accuracy`` 10,000 bounds the rank error at 0.01%.
    """
    ok = notices(facts).where(F.col("ok") == 1)
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    grouped = ok.groupBy("req_date").agg(F.count(F.lit(1)).alias("success_count"), q.alias("_q"))
    return grouped.select(
        "req_date",
        "success_count",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


# ---- estimates -------------------------------------------------------------------


def approx_daily_distinct_orders(facts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per date, the estimated number of distinct non-null order ids among valid notices.

    HyperLogLog++ with relative standard deviation ``rsd``: a fixed-size sketch
    per date and task, merged across tasks, whatever the data size.
    """
    return notices(facts).groupBy("req_date").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("distinct_orders")
    )


def approx_province_heavy_hitters(facts: DataFrame, share: float = 0.05) -> DataFrame:
    """Province codes holding at least ``share`` of valid notices, with their counts.

    Per-code counts are a partial aggregate (one row per code and task), so
    they are cheap enough to compute exactly; the estimate is the exact count.
    """
    counts = notices(facts).groupBy("province_code").agg(F.count(F.lit(1)).alias("est_count"))
    total = notices(facts).select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_count") >= F.lit(share) * total)


# ---- resends -----------------------------------------------------------------------


def first_copy_per_order(facts: DataFrame) -> DataFrame:
    """Each non-null order id's earliest copy (by arrival, then position); NULL ids all kept."""
    order = F.struct("ingest_ts", "topic", "partition", "offset")
    cols = [c for c in facts.columns if c != "order_id"]
    keyed = facts.where(F.col("order_id").isNotNull())
    firsts = keyed.groupBy("order_id").agg(F.min_by(F.struct(*cols), order).alias("_row"))
    kept = firsts.select("order_id", "_row.*").select(*facts.columns)
    return kept.unionByName(facts.where(F.col("order_id").isNull()))


def dedup_order_daily_totals(facts: DataFrame) -> DataFrame:
    """Daily notice totals counting each order id once."""
    return reports.notice_daily_totals(first_copy_per_order(notices(facts)))


# ---- event-time windows --------------------------------------------------------------


def sliding_success_rate(facts: DataFrame, length: str = "60 minutes", slide: str = "15 minutes") -> DataFrame:
    """Notice volume and success rate in windows of start time sliding every ``slide``."""
    grouped = notices(facts).groupBy(F.window("start_ts", length, slide).alias("w")).agg(
        reports.order_count(), reports.success_count()
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "order_count",
        "success_count",
        reports.ratio("success_count", "order_count").alias("success_rate"),
    )


def late_hourly_volume(facts: DataFrame) -> DataFrame:
    """Hourly notice volume, plus the notices of each hour that arrived an hour or more late."""
    with_lag = notices(facts).withColumn("_lag", lag_ms())
    return with_lag.groupBy("req_date", "req_hour").agg(
        reports.success_count(),
        reports.success_amount(),
        _count_if(F.col("_lag") >= HOUR_MS).alias("late_notices"),
    )


# ---- forecast ------------------------------------------------------------------------


def hourly_volume_forecast(facts: DataFrame, window_days: int = 7) -> DataFrame:
    """Next day's notice orders per province code and hour of day.

    The forecast for the day after the last start date is the mean over the
    trailing ``window_days`` days of that code's orders in that hour, an hour
    without notices counting as zero (so no date grid is needed).  A history
    shorter than the window is averaged over the days it covers.  Start dates
    that are not real dates are left out.
    """
    dated = notices(facts).withColumn("_day", F.to_date(F.try_to_timestamp("req_date", F.lit("yyyyMMdd")))).where(
        F.col("_day").isNotNull()
    )
    last_day = dated.select(F.max("_day")).scalar()
    first_day = dated.select(F.min("_day")).scalar()
    covered = F.least(F.lit(window_days), F.datediff(last_day, first_day) + 1)
    recent = dated.where(F.col("_day") > F.date_sub(last_day, window_days))
    counts = recent.groupBy("province_code", "req_hour").agg(F.count(F.lit(1)).alias("_orders"))
    return counts.select(
        "province_code",
        F.date_format(F.date_add(last_day, 1), "yyyyMMdd").alias("forecast_date"),
        "req_hour",
        (F.col("_orders") / covered.cast("double")).alias("forecast_orders"),
        F.lit(window_days).alias("window_days"),
    )
