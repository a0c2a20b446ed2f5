"""Column expressions that read the seven message fields out of a JSON value.

Decoding stays inside the JVM: ``from_json`` with a fixed all-string schema
(Catalyst prunes it to the fields a query touches) plus a corrupt-record column
that tells objects from junk.  The parser is made strict so that only standard
JSON counts as an object: no single quotes, no ``NaN`` literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON field names of a top-up message and the column names used for them.
MESSAGE_FIELDS: list[tuple[str, str]] = [
    ("serviceName", "service_name"),
    ("bussinessRst", "bussiness_rst"),
    ("chargefee", "chargefee"),
    ("provinceCode", "province_code"),
    ("orderId", "order_id"),
    ("requestId", "request_id"),
    ("receiveNotifyTime", "receive_notify_time"),
]

CORRUPT_COLUMN = "_corrupt_record"

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name, _ in MESSAGE_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# A message field that holds a JSON number: the field's name with its colon, and the number as written.
_NUMBER_FIELD = (
    '("(?:' + "|".join(name for name, _ in MESSAGE_FIELDS) + r')"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)


def computed_here(value: Column) -> Column:
    """``value``, computed only where it is selected.

    The optimiser copies cheap-looking expressions into the filters that use them and runs
    those first. It leaves alone what may be random, so a random number that decides nothing keeps costly steps single.
    """
    return F.when(F.rand(0) + 1 > 0, value)


def parse_message(value: Column) -> Column:
    """Struct of the seven fields (as text) plus ``_corrupt_record``.

    The parser re-renders JSON numbers (``29.850`` becomes ``29.85``) and rounds
    long ones, so numbers in the seven fields are quoted first and read as text.
    A quote inside a JSON string is escaped, so text that looks like a field is
    left alone there, and fields of nested objects stay where they are.  Most
    messages hold strings only; a quick look for a number spares them the rewriting.
    """
    quoted = F.when(value.rlike(r":\s*-?[0-9]"), F.regexp_replace(value, _NUMBER_FIELD, '$1"$2"')).otherwise(value)
    return F.from_json(quoted, MESSAGE_SCHEMA, JSON_OPTIONS)


def is_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is one JSON object; false for null, blank, junk or other JSON types."""
    one_object = value.isNotNull() & parsed.isNotNull() & parsed[CORRUPT_COLUMN].isNull()
    # The parser stops behind the first object.  As the only element of an array, text behind it shows.
    wrapped = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", JSON_OPTIONS)
    alone = F.when(value.rlike(r"\}\s*\S"), F.coalesce(F.size(wrapped) == 1, F.lit(False))).otherwise(F.lit(True))
    return one_object & alone
