"""Column expressions shared by batch and streaming jobs.

Everything here is a plain ``pyspark.sql.Column`` built from JVM functions, so
it stays inside whole-stage code generation and works on streams unchanged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# Prices below this are summed exactly; sums of any number of such sales fit a decimal.
EXACT_PRICE_LIMIT = 1e9

# Basic ISO-8601 sale time: date, 'T', time, a 3 to 9 digit fraction and a
# mandatory offset written as Z, +HH, +HHMM or +HH:MM (or with '-').
BASIC_ISO_REGEX = r"^[0-9]{8}T[0-9]{6}\.[0-9]{3,9}(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
BASIC_ISO_PATTERN = "yyyyMMdd'T'HHmmss.SSSSSSSSS[XXX][XX][X]"

# ``\z`` is the very end; ``$`` would also match before a final line break.
# Base-10 integer with an optional leading minus, and a plain decimal number.
INTEGER_REGEX = r"^-?[0-9]+\z"
DECIMAL_REGEX = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def to_micros(moment: str | datetime) -> int:
    """Microseconds since the epoch of a UTC time given as text or datetime."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_micros(moment: str | datetime | Column) -> Column:
    """A time as epoch microseconds: a literal for fixed times, else the column's."""
    if isinstance(moment, Column):
        return F.unix_micros(moment)
    return F.lit(to_micros(moment)).cast("bigint")


def timestamp_lit(moment: str | datetime) -> Column:
    """A UTC timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(moment)))


def whole_days(start: Column | str | datetime, end: Column | str | datetime) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Either side is a timestamp column or a fixed UTC time.  Calendar dates
    play no part: 23:00 to 01:00 the next day is 0 days, and an ``end`` before
    ``start`` gives a negative count.  The arithmetic is on integer
    microseconds, so it is exact.
    """
    diff = as_micros(end) - as_micros(start)
    day = F.lit(MICROS_PER_DAY).cast("bigint")
    # The JVM remainder keeps the sign of the dividend, so subtracting it
    # leaves the multiple of a day nearest to zero.
    return ((diff - diff % day) / day).cast("bigint")


def parse_basic_iso(text: Column) -> Column:
    """UTC instant of a basic ISO-8601 sale time, or null when the text is not one.

    The regular expression enforces the fraction and the offset; the parser
    rejects impossible calendar times such as 30 February.
    """
    return F.when(
        text.rlike(BASIC_ISO_REGEX),
        F.try_to_timestamp(text, F.lit(BASIC_ISO_PATTERN)),
    )


def line_value_exact(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price as an exact decimal, for order-independent sums.

    A double is taken at its shortest decimal text (9.99 is 9.99, not the
    binary neighbour), kept to 12 decimal places.  Sums of these decimals do
    not depend on row order or partitioning; cast to double once at the end.
    Prices of ``EXACT_PRICE_LIMIT`` or more give null here, see :func:`line_value_large`.
    """
    exact = F.when(F.abs(unit_price) < EXACT_PRICE_LIMIT, unit_price)
    return quantity.cast("decimal(10,0)") * exact.cast("decimal(26,12)")


def line_value_large(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price as a double for prices too large for exact sums, else null."""
    large = (F.abs(unit_price) >= EXACT_PRICE_LIMIT) & ~F.isnan(unit_price)
    return F.when(large, quantity.cast("double") * unit_price)


def total_value(exact: Column, large: Column) -> Column:
    """The total of a sum of exact line values and one of large ones, as a double."""
    return F.coalesce(exact.cast("double") + F.coalesce(large, F.lit(0.0)), large)


def spend(quantity: Column, unit_price: Column) -> Column:
    """Aggregate: total of quantity x unit_price over all rows, exact for usual prices."""
    return total_value(F.sum(line_value_exact(quantity, unit_price)), F.sum(line_value_large(quantity, unit_price)))



def double_text(value: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same value.

    Plain form with at least one fractional digit for 0.001 <= |x| < 10^7,
    otherwise ``m.mmmE<exponent>`` (``1.0E-4``, ``1.0E7``).  Spark prints the
    JVM's form; the replacements strip the trailing zeros some JVMs add
    (``0.0020``), never the single digit after the point.
    """
    text = value.cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.regexp_replace(text, r"(\.[0-9]*?[0-9])0+E", "$1E")


def integer_text(value: Column) -> Column:
    """Plain base-10 text of an integer."""
    return value.cast("bigint").cast("string")


def iso_millis_text(ts: Column) -> Column:
    """UTC time as ``yyyy-MM-dd'T'HH:mm:ss.SSS`` followed by ``Z``."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))


def dot_double(left: Column, right: Column) -> Column:
    """Dot product of two float arrays, multiplied and summed in double, in order."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )
