"""Numeric column expressions.

Register quantities and prices arrive as text. ``amount`` turns such text into an exact
``DECIMAL(18,4)``: the text, stripped of surrounding white space, must be a plain decimal
numeral (optional sign, digits, optional fraction); it is rounded half-up to four places.
Anything else -- empty text, junk such as ``x``, ``1,5`` or ``$1200``, or more than fourteen
integer digits -- is NULL. All arithmetic stays in decimals so that ``100 x 0.29`` is exactly 29.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# White space removed around a numeral: space, tab, line feed, carriage return, form feed,
# vertical tab (the characters of the regular-expression class \s).
_SPACES = " \t\n\r\f\u000b"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def amount(text) -> Column:
    """Exact value of a numeral written as text, or NULL when it is not a plain numeral."""
    stripped = F.trim(_col(text), F.lit(_SPACES))
    return F.when(stripped.rlike(_NUMERAL), stripped.try_cast(AMOUNT_TYPE))


def truncate_to_long(value) -> Column:
    """Truncate a decimal toward zero to a 64-bit integer (1.9 -> 1, -1.9 -> -1).

    A value outside the 64-bit range raises an error, whatever the ANSI setting: a NULL in its
    place would drop the largest amounts from every total without a trace.
    """
    value = _col(value)
    outside = (value <= F.lit("-9223372036854775809").cast("decimal(19,0)")) | (
        value >= F.lit("9223372036854775808").cast("decimal(19,0)"))
    error = F.raise_error(F.concat(F.lit("amount exceeds 64 bits: "), value.cast("string")))
    return F.when(outside, error.cast("long")).otherwise(value.cast("long"))


def exact_sum(column) -> Column:
    """Sum of whole numbers, exact on the way; raises an error if the total exceeds 64 bits."""
    return truncate_to_long(F.sum(_col(column).cast("decimal(28,0)")))


def line_value(quantity, unit_price) -> Column:
    """Quantity times unit price computed exactly, then truncated toward zero; NULL when
    either side is not a numeral. A result beyond 64 bits raises an error.

    Works on plain columns and on lambda variables inside higher-order functions.
    """
    return truncate_to_long(amount(quantity) * amount(unit_price))


def weighted_mean(total_points, total_credits) -> Column:
    """points / credits as a double; NULL when credits are zero or either side is NULL.

    Dividing the two exact integer sums once keeps equal ratios equal (180/2 == 270/3).
    """
    return F.try_divide(_col(total_points).cast("double"), _col(total_credits).cast("double"))
