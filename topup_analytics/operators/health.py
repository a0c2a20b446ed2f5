"""Checks on the health of provinces' gateways and on how final a day's report is.

Each starts from a small keyed sum (per hour, half hour, arrival day or latency), so that
windows order a few rows per province and day, never a province's messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topup_analytics.operators.facts import notices
from topup_analytics.operators.reports import fail_count, order_count, ratio, success_amount, success_count

#: Hours whose pooled failure rate an hour is compared with.
TRAILING_HOURS = 168
#: Least silence that counts, in seconds.
SILENCE_SECONDS = 1800


def failure_rate_alerts(facts: DataFrame, margin_percent: int = 10) -> DataFrame:
    """Start hours in which a province's notice failure rate exceeds that of its last seven days by more than the margin.

    The trailing rate pools all notices of the 168 hours before, this hour
    excluded; without any there is no alert. The comparison is made in whole
    numbers, so a difference of exactly the margin raises none. Notices without a code are one province.
    """
    hour = F.expr("unix_seconds(start_ts) div 3600").alias("_hour")
    hourly = notices(facts).groupBy("province_code", "req_date", "req_hour", hour).agg(order_count(), fail_count())
    before = Window.partitionBy("province_code").orderBy("_hour").rangeBetween(-TRAILING_HOURS, -1)
    compared = hourly.withColumns({f"_{c}": F.sum(c).over(before) for c in ("order_count", "fail_count")})

    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    excess = whole("fail_count") * whole("_order_count") - whole("_fail_count") * whole("order_count")
    return compared.where(100 * excess > margin_percent * whole("order_count") * whole("_order_count")).select(
        "province_code",
        "req_date",
        "req_hour",
        "order_count",
        "fail_count",
        ratio("fail_count", "order_count").alias("fail_rate"),
        ratio("_fail_count", "_order_count").alias("trailing_fail_rate"),
    )


def province_silence_periods(facts: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Times of ``seconds`` or more between successive successful notices of a province, with the failures meanwhile.

    Start times are sorted into slots of that length. Within a slot no two are so
    far apart, so a silence runs from the last success of one slot to the first
    of the next slot that has any. Failures are counted from the first moment of a silence to before its end.
    ``facts`` is read twice; give a stored table where decoding is dear.
    """
    slot = F.expr(f"unix_seconds(start_ts) div {seconds}")
    timed = notices(facts).select("province_code", "start_ts", "ok", slot.alias("_slot"))
    succeeded = timed.where("ok = 1").groupBy("province_code", "_slot")
    ends = succeeded.agg(F.min("start_ts").alias("silent_until"), F.max("start_ts").alias("_last"))
    silent_from = F.lag("_last").over(Window.partitionBy("province_code").orderBy("_slot"))
    periods = ends.withColumn("silent_from", silent_from).where(
        F.unix_micros("silent_until") - F.unix_micros("silent_from") >= seconds * 1_000_000
    )
    periods = periods.select("province_code", "silent_from", "silent_until")

    first, last = (F.expr(f"unix_seconds({c}) div {seconds}") for c in ("silent_from", "silent_until"))
    covered = periods.withColumn("_slot", F.explode(F.sequence(first, last))).alias("p")
    failed = timed.where("ok = 0").alias("f")
    during = (
        F.col("p.province_code").eqNullSafe(F.col("f.province_code"))
        & (F.col("p._slot") == F.col("f._slot"))
        & (F.col("f.start_ts") >= F.col("p.silent_from"))
        & (F.col("f.start_ts") < F.col("p.silent_until"))
    )
    return (
        covered.join(failed, during, "left")
        .groupBy("p.province_code", "silent_from", "silent_until")
        .agg(F.count("f.ok").alias("failed_notices"))
    )


def daily_report_restatement(facts: DataFrame) -> DataFrame:
    """Each start date's notice totals as known at the end of every day on which notices of that date arrived.

    ``complete_share`` is the part of the date's notices known by then; on its last day it is 1 and the totals are final.
    """
    arrived = F.date_format(F.date_from_unix_date(F.expr("int(floor(unix_seconds(ingest_ts) / 86400))")), "yyyyMMdd")
    daily = notices(facts).groupBy("req_date", arrived.alias("known_date")).agg(
        order_count(), success_count(), success_amount()
    )
    date = Window.partitionBy("req_date")
    so_far = date.orderBy("known_date").rowsBetween(Window.unboundedPreceding, 0)
    kinds = {c: daily.schema[c].dataType for c in ("order_count", "success_count", "success_amount")}
    known = daily.withColumn("_all", F.sum("order_count").over(date)).withColumns(
        {c: F.sum(c).over(so_far).cast(kind) for c, kind in kinds.items()}
    )
    return known.select("req_date", "known_date", *kinds, ratio("order_count", "_all").alias("complete_share"))


def province_latency_profile(facts: DataFrame) -> DataFrame:
    """Per province code and start date: successes, mean latency and its exact median and 99th percentile.

    Percentiles are latencies that occur: the smallest that at least that share of
    the successes does not exceed. Equal latencies are counted before they are ordered.
    """
    key = ["province_code", "req_date"]
    counted = notices(facts).where("ok = 1").groupBy(*key, "latency_ms").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*key)
    up_to = F.sum("_n").over(group.orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.withColumns({"_up_to": up_to, "_all": F.sum("_n").over(group)})

    def percentile(share: int) -> Column:
        return F.min(F.when(100 * F.col("_up_to") >= share * F.col("_all"), F.col("latency_ms")))

    summed = F.sum(F.col("latency_ms") * F.col("_n")).cast("double")
    return placed.groupBy(*key).agg(
        F.sum("_n").alias("success_count"),
        (summed / F.sum("_n")).alias("mean_latency_ms"),
        percentile(50).alias("p50_ms"),
        percentile(99).alias("p99_ms"),
    )
