"""Decoding, validation and splitting of log records.

Every record is decoded once into the seven message fields, then sorted into
one of three fates:

* *accepted*: a notice or request the reports can use;
* *rejected*: a broken message, quarantined with the first rule it breaks;
* *ignored*: a well-formed message of another service.

Rules, in order (the first match is the reason):

1. ``bad_json``        -- the value is null, blank, malformed or not a JSON object
2. ``missing_service`` -- no ``serviceName``
   (other service names are ignored from here on)
3. ``bad_fee``         -- ``chargefee`` missing or not a number fitting ``decimal(18,2)``
4. ``bad_request_id``  -- ``requestId`` missing or shorter than 12 characters
5. ``bad_timestamp``   -- notices only: start or end stamp missing or not a real time
6. ``missing_result``  -- no ``bussinessRst``

A record is a distinct (topic, partition, offset).  Deduplication happens after
the records are narrowed to facts, so the shuffle that removes re-read copies
carries facts rather than raw JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.config import MonitorConfig
from topup_analytics.functions import messages as msg
from topup_analytics.functions import stamps
from topup_analytics.functions.money import AMOUNT_TYPE, parse_fee
from topup_analytics.sources.log import RECORD_KEY

NOTICE = "notice"
REQUEST = "request"

FIELD_COLUMNS = [column for _, column in msg.MESSAGE_FIELDS]


def decode(log: DataFrame) -> DataFrame:
    """Per record: position, ``ingest_ts``, raw ``value``, ``is_object`` and the seven fields.

    Fields are NULL unless the value is one JSON object, and hold JSON numbers as written.
    """
    parsed = msg.parse_message(F.col("value"))
    staged = log.select(*RECORD_KEY, "ingest_ts", "value", msg.computed_here(parsed).alias("_msg"))
    obj = msg.computed_here(msg.is_object(F.col("value"), F.col("_msg")))
    staged = staged.withColumn("is_object", obj)
    fields = [F.when(F.col("is_object"), F.col("_msg")[name]).alias(column) for name, column in msg.MESSAGE_FIELDS]
    return staged.select(*RECORD_KEY, "ingest_ts", "value", "is_object", *fields)


def message_kind(service_name: Column, cfg: MonitorConfig) -> Column:
    """``notice``, ``request`` or NULL, by exact service name."""
    return F.when(service_name == cfg.notice_service, F.lit(NOTICE)).when(
        service_name == cfg.request_service, F.lit(REQUEST)
    )


def classify(decoded: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Adds ``kind``, ``fee``, ``start_ts``, ``end_ts`` and ``reason`` (NULL unless rejected)."""
    cfg = cfg or MonitorConfig()
    kind = message_kind(F.col("service_name"), cfg)
    fee = parse_fee(F.col("chargefee"))
    start_ts = stamps.stamp_to_timestamp(F.col("request_id"))
    end_ts = stamps.stamp_to_timestamp(F.col("receive_notify_time"))
    with_cols = decoded.select(
        "*",
        kind.alias("kind"),
        fee.alias("fee"),
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("service_name").isNull(), F.lit("missing_service"))
        .when(F.col("kind").isNull(), F.lit(None).cast("string"))
        .when(F.col("fee").isNull(), F.lit("bad_fee"))
        .when(
            F.col("request_id").isNull() | (F.length("request_id") < 12),
            F.lit("bad_request_id"),
        )
        .when(
            (F.col("kind") == NOTICE) & (F.col("start_ts").isNull() | F.col("end_ts").isNull()),
            F.lit("bad_timestamp"),
        )
        .when(F.col("bussiness_rst").isNull(), F.lit("missing_result"))
    )
    return with_cols.select("*", msg.computed_here(reason).alias("reason"))


def is_accepted() -> Column:
    """Predicate on a classified frame: a valid notice or request."""
    return F.col("kind").isNotNull() & F.col("reason").isNull()


def json_decode(log: DataFrame) -> DataFrame:
    """One row per record: is it a JSON object, and its seven fields as written."""
    return (
        decode(log)
        .select(*RECORD_KEY, "is_object", *FIELD_COLUMNS)
        .dropDuplicates(RECORD_KEY)
    )


def rejected_messages(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Quarantine: one row per invalid record with its ``reason`` and raw ``value``."""
    return (
        classify(decode(log), cfg)
        .where(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "reason", "value")
        .dropDuplicates(RECORD_KEY)
    )


def _kind_filter(log: DataFrame, service: str, columns: list[str]) -> DataFrame:
    decoded = decode(log)
    return (
        decoded.where(F.col("service_name") == service)
        .select(*RECORD_KEY, *columns)
        .dropDuplicates(RECORD_KEY)
    )


def notice_filter(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Records whose service name is exactly the notice service; raw fields, no validation."""
    cfg = cfg or MonitorConfig()
    return _kind_filter(log, cfg.notice_service, FIELD_COLUMNS[1:])


def request_filter(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Records whose service name is exactly the request service; the end stamp is not read."""
    cfg = cfg or MonitorConfig()
    return _kind_filter(log, cfg.request_service, FIELD_COLUMNS[1:-1])


def accepted_messages(log: DataFrame, cfg: MonitorConfig | None = None, dedup: bool = True) -> DataFrame:
    """Valid notices and requests as normalised facts, one row per record.

    Columns: position, ``ingest_ts``, ``kind``, start-time keys, ``province_code``,
    ``order_id``, ``result_code``, ``start_ts``, ``ok``, ``amount`` (the fee on
    success, else 0) and ``latency_ms`` (end minus start on success, else 0;
    NULL for requests, which carry no end stamp).  Streams pass ``dedup=False``
    and remove copies themselves.
    """
    cfg = cfg or MonitorConfig()
    facts = _facts(classify(decode(log), cfg), cfg)
    # Deduplicating by position (rather than a distinct over every fact
    # column) lets Catalyst prune the columns a result does not use, so the
    # shuffle carries only the key and the needed facts.  The filter comes
    # behind it: pushed below the decoding, it would parse each message many times.
    return _accepted(facts.dropDuplicates(RECORD_KEY) if dedup else facts)


def outcomes(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Every record, accepted or not, as facts with its ``reason``; only rejected ones keep their raw ``value``.

    All outputs of a batch can be derived from this narrow frame. No deduplication.
    """
    cfg = cfg or MonitorConfig()
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return _facts(classify(decode(log), cfg), cfg, "reason", value)


def accepted_facts(outcomes: DataFrame) -> DataFrame:
    """The accepted rows of :func:`outcomes` as normalised facts."""
    return _accepted(outcomes.drop("reason", "value"))


def _accepted(facts: DataFrame) -> DataFrame:
    return facts.where("_accepted").drop("_accepted")


def _facts(classified: DataFrame, cfg: MonitorConfig, *others: str | Column) -> DataFrame:
    """Every row as facts, with ``_accepted`` for those that count and any ``others``."""
    ok = F.when(F.col("bussiness_rst") == cfg.success_code, 1).otherwise(0)
    zero_amount = F.lit(0).cast(AMOUNT_TYPE)
    latency = F.unix_millis("end_ts") - F.unix_millis("start_ts")
    return classified.select(
        *RECORD_KEY,
        is_accepted().alias("_accepted"),
        "ingest_ts",
        "kind",
        stamps.date_key(F.col("request_id")).alias("req_date"),
        stamps.hour_key(F.col("request_id")).alias("req_hour"),
        stamps.minute_key(F.col("request_id")).alias("req_minute"),
        "province_code",
        "order_id",
        F.col("bussiness_rst").alias("result_code"),
        "start_ts",
        ok.alias("ok"),
        F.when(ok == 1, F.col("fee")).otherwise(zero_amount).alias("amount"),
        F.when(F.col("kind") == NOTICE, F.when(ok == 1, latency).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("latency_ms"),
        *others,
    )


def top_up_messages(log: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Every notice or request by service name, valid or not, classified, one row per record."""
    return classify(decode(log), cfg).where(F.col("kind").isNotNull())
