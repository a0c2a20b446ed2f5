"""Compact ``yyyyMMddHHmmssSSS`` stamps and the keys cut from them.

Spark's datetime parser returns NULL for the compact pattern with adjacent
``ss`` and ``SSS`` fields, so a dot is inserted before the milliseconds and the
pattern ``yyyyMMddHHmmss.SSSX`` is used, with a ``Z`` for UTC appended.  Only a stamp whose first 17 characters
are digits is parsed, so a short ``...50`` is never read as 500 ms; the
parser is strict, so month 13, 31 June or hour 24 give NULL.  Stamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stamp_prefix_ok(stamp: Column) -> Column:
    """True when the first 17 characters are all digits."""
    return F.substring(stamp, 1, 17).rlike("^[0-9]{17}$")


def stamp_to_timestamp(stamp: Column) -> Column:
    """UTC timestamp of the first 17 characters, or NULL when they are not a real time."""
    text = F.concat(F.substring(stamp, 1, 14), F.lit("."), F.substring(stamp, 15, 3), F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss.SSSX"))
    return F.when(stamp_prefix_ok(stamp), parsed)


def stamp_millis(stamp: Column) -> Column:
    """Epoch milliseconds of a compact stamp, or NULL."""
    return F.unix_millis(stamp_to_timestamp(stamp))


def date_key(request_id: Column) -> Column:
    """Characters 1-8 (``yyyyMMdd``), unvalidated."""
    return F.substring(request_id, 1, 8)


def hour_key(request_id: Column) -> Column:
    """Characters 9-10 (``HH``), zero padding kept."""
    return F.substring(request_id, 9, 2)


def minute_key(request_id: Column) -> Column:
    """Characters 11-12 (``mm``), zero padding kept."""
    return F.substring(request_id, 11, 2)
