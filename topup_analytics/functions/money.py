"""Fee parsing and counter narrowing.

Amounts are exact decimals: a fee becomes ``decimal(18,2)`` rounded half-up
and sums stay decimal.  Counters are whole numbers, truncated toward zero once
after the exact sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_fee(fee: Column) -> Column:
    """Fee text as ``decimal(18,2)`` rounded half-up, NULL when unusable.

    NULL for a missing or empty fee, text that is not a plain number (``abc``,
    ``NaN``, ``Infinity``), or a value that does not fit after rounding (``1e30``).
    """
    return F.when(fee.rlike(PLAIN_NUMBER), fee.try_cast(AMOUNT_TYPE))


def truncate_to_long(amount: Column) -> Column:
    """Whole number toward zero: 41.99 gives 41, -2.5 gives -2."""
    return amount.cast("bigint")
