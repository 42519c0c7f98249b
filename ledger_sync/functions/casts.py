"""Strict casts for staged strings. Invalid input returns null, regardless of ANSI mode.

Spark's own casts are too permissive: they accept dates with a trailing time, non-ASCII digits and tab padding.
None of these expressions depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_sync.schemas import AMOUNT_TYPE

_MANTISSA_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^ *[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})? *\z"
# Numbers that are zero or underflow to zero. Spark's cast either rejects their exponents or takes minutes on them.
_ZERO_OR_UNDERFLOW_PATTERN = rf"^ *[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}}) *\z"
_SHORT_INTEGER_PATTERN = r"^\d{1,18}\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_number(text: Column | str) -> Column:
    """Parse digits with an optional sign, ``.`` and exponent as ``AMOUNT_TYPE``, rounding half away from zero."""
    text = _to_column(text)
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), 0),
    )


def to_whole_number(text: Column | str) -> Column:
    """Parse an integral value as a bigint: ``007`` and ``7.0`` return 7, ``1.5`` returns null."""
    text = _to_column(text)
    number = to_number(text)
    return F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("bigint")).when(
        number % 1 == 0, number.try_cast("bigint")
    )


def restate_number(text: Column | str) -> Column:
    """Normalize a numeric string to plain decimal notation, without padding or trailing fractional zeros."""
    return F.regexp_replace(to_number(text).try_cast("string"), r"\.?0*\z", "")


def to_date(text: Column | str) -> Column:
    """Parse a valid year-month-day date with no leading or trailing characters."""
    text = _to_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset as a ``timestamp_ntz`` in UTC."""
    text = _to_column(text)
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return to_utc_ntz(
        F.when(text.rlike(_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp_ltz"))
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.expr("timestamp_ntz '1970-01-01'") + F.unix_micros(instant) * F.expr(
        "interval 1 microsecond"
    )


def whole_seconds(moment: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the second."""
    moment = _to_column(moment)
    return moment - F.make_dt_interval(secs=F.extract(F.lit("second"), moment) % 1)


def whole_hours(moment: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    moment = _to_column(moment)
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def timestamp_literal(moment: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")
