"""Column functions that read amounts, days and ids sent as text, and rates.

The raw feeds send numbers as text with decimal commas, exponents, words and
padding.  These readers accept only well-formed decimal numerals and give null
for anything else, so they are safe with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces, optional sign, digits with an optional point and fraction or a
# point and digits, optional exponent, optional spaces.
DECIMAL_NUMERAL = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# The same without an exponent: the only form accepted for days overdue.
PLAIN_NUMERAL = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
# A numeral whose value is at least zero: no minus sign, or a minus on zero.
NON_NEGATIVE_NUMERAL = (
    r"^ *(\+?([0-9]+\.?[0-9]*|\.[0-9]+)|-(0+\.?0*|\.0+))([eE][+-]?[0-9]+)? *\z"
)
# An integer id sent as text.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(35,2)"


def to_money(c: Column) -> Column:
    """Text amount -> ``decimal(18,2)``, rounded half up; null when not a numeral.

    ``'12.345'`` gives 12.35, ``'1e3'`` gives 1000.00; decimal commas, words and
    values of more than 16 integer digits give null.
    """
    s = c.cast("string")
    return F.when(s.rlike(DECIMAL_NUMERAL), s.try_cast(MONEY_TYPE))


def to_days(c: Column) -> Column:
    """Text days -> int, keeping the integer part toward zero (``'12.7'`` -> 12).

    Exponents, words and values outside the int range give null.
    """
    s = c.cast("string")
    return F.when(s.rlike(PLAIN_NUMERAL), s.try_cast("decimal(38,18)").try_cast("int"))


def is_non_negative_amount(c: Column) -> Column:
    """True when the text is a decimal numeral (any size) whose value is >= 0."""
    return F.coalesce(c.cast("string").rlike(NON_NEGATIVE_NUMERAL), F.lit(False))


def to_client_key(c: Column) -> Column:
    """A customer id sent as text, read as a bigint; null when not an integer."""
    s = c.cast("string")
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def safe_percent(num: Column, den: Column) -> Column:
    """``100 x num / den`` as ``decimal(35,2)`` when ``den > 0``, else 0.

    The quotient is rounded half up to 6 decimals, then to 2, as decimal
    arithmetic, so 0.124999999 gives 0.13.
    """
    quotient = F.round(num * F.lit(100) / den, 6)
    return F.when(den > 0, F.round(quotient, 2)).otherwise(F.lit(0)).cast(RATE_TYPE)


def count_percent(num: Column, den: Column) -> Column:
    """``100 x num / den`` for two counts: the exact quotient rounded half up to
    2 decimals, as a double; 0 when ``den`` is 0."""
    exact = num.cast("decimal(20,0)") * F.lit(100) / den.cast("decimal(20,0)")
    return F.when(den > 0, F.round(exact, 2)).otherwise(F.lit(0)).cast("double")
