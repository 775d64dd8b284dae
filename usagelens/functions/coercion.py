"""Number coercion and rounding expressions.

Wire attributes are strings.  The lenient rule accepts an optional sign,
digits and/or a decimal point (``5``, ``5.``, ``.5``, ``5.25``), single
underscores between digits, and an optional exponent, with white space
around the whole.  ``inf``, ``nan``, hex and everything else is not a
number.  Integers go through the double value and truncate toward zero,
so ``"100.0"`` is 100 and ``"-2.7"`` is -2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagelens.functions.jsontext import strip_ws

_DIGITS = r"[0-9]+(?:_[0-9]+)*"
LENIENT_NUMBER_PATTERN = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)
#: How nearly all numbers are written; Spark reads these as they are, without trimming.
_PLAIN_LONG = r"^[0-9]{1,15}\z"
_PLAIN_DOUBLE = r"^[0-9]{1,15}(?:\.[0-9]{1,30})?\z"
_MAX_DOUBLE = 1.7976931348623157e308


def lenient_double(raw: Column) -> Column:
    """The finite double value of a lenient number string, else NULL."""
    text = strip_ws(raw)
    value = F.when(
        text.rlike(LENIENT_NUMBER_PATTERN),
        F.regexp_replace(text, "_", "").try_cast("double"),
    )
    finite = F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)
    return F.when(raw.rlike(_PLAIN_DOUBLE), raw.try_cast("double")).otherwise(finite)


def lenient_long(raw: Column) -> Column:
    """The lenient double truncated toward zero; NULL outside the 64-bit range."""
    value = lenient_double(raw)
    whole = F.when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint"))
    return F.when(raw.rlike(_PLAIN_LONG), raw.try_cast("bigint")).otherwise(whole)


def pround(x: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals by scaling, as pandas does.

    ``rint(x * 10^n) / 10^n`` reproduces the scale-round-unscale behaviour of
    a dataframe ``round``; plain ``bround`` on the decimal representation
    disagrees on values that are not exactly representable.
    """
    scale = float(10**places)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` where a zero denominator counts as 1.

    So a zero denominator returns the numerator itself, never NULL or an
    error (ANSI division by zero is avoided).
    """
    den = F.when(denominator == 0, F.lit(1)).otherwise(denominator)
    return numerator.cast("double") / den.cast("double")
