"""Typing of ledger text: dates, numbers, months and elapsed days.

Ledgers hold text exactly as exported. These expressions type it per value,
so a bad value becomes null instead of failing the job, and every row keeps
its own format. They assume the session time zone is UTC (see
``realtyflow.session.use_utc``): bare dates are midnight UTC and months are
UTC months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from realtyflow.functions.text import strip_text

# ISO date, optionally with a time, fraction and UTC offset.
ISO_DATE_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)
US_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}$"
COMPACT_DATE_PATTERN = r"^\d{8}$"
# A plain decimal or exponent form: 850000, -3.5, .5, 850e3.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(col: Column | str) -> Column:
    """Date text to a UTC timestamp.

    Accepts ISO dates and timestamps (offsets converted, a bare date is
    midnight UTC), MM/DD/YYYY and YYYYMMDD. Anything else, blanks and
    impossible dates included, is null.
    """
    text = strip_text(_col(col))
    # A cast wants seconds where an offset follows the time. Most dates have no time.
    full = F.when(F.length(text) > 10, F.regexp_replace(text, r"^(.{10}[T ]\d{2}:\d{2})(Z|[+-].*)$", "$1:00$2")).otherwise(text)
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), full.try_cast("timestamp"))
        .when(text.rlike(US_DATE_PATTERN), F.try_to_timestamp(text, F.lit("MM/dd/yyyy")))
        .when(text.rlike(COMPACT_DATE_PATTERN), F.try_to_timestamp(text, F.lit("yyyyMMdd")))
    )


def parse_number(col: Column | str) -> Column:
    """Number text to a double; thousands separators, suffixes and tokens are null."""
    text = strip_text(_col(col))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def month_key(ts: Column | str) -> Column:
    """UTC calendar month of a timestamp as 'YYYY-MM'; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, elapsed time floored; null if either is null.

    Two hours across midnight is 0 and eleven hours earlier is -1, unlike
    ``datediff`` which counts calendar boundaries.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")
