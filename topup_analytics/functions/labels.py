"""Period labels and counter hash keys built from the start-time keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY_PREFIX = "A-"
MINUTE_PREFIX = "B-"
# Fields of a daily counter hash and the measure each holds.
DAILY_FIELDS = ["total", "success", "money", "time"]


def minute_label(req_date: Column, req_hour: Column, req_minute: Column) -> Column:
    """``yyyyMMdd-HH-mm``."""
    return F.concat_ws("-", req_date, req_hour, req_minute)


def hour_label(req_date: Column, req_hour: Column) -> Column:
    """``yyyyMMdd-HH``."""
    return F.concat_ws("-", req_date, req_hour)


def daily_key(req_date: Column) -> Column:
    """Daily-total hash ``A-yyyyMMdd``."""
    return F.concat(F.lit(DAILY_PREFIX), req_date)


def minute_key(req_date: Column) -> Column:
    """Minute-of-hour hash ``B-yyyyMMdd``."""
    return F.concat(F.lit(MINUTE_PREFIX), req_date)


def minute_field(measure: str, req_minute: Column) -> Column:
    """Field ``<measure>-mm`` of a minute-of-hour hash, e.g. ``total-05``."""
    return F.concat(F.lit(measure + "-"), req_minute)
