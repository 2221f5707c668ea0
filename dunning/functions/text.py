"""Column functions that clean raw text values.

All of them are built from Spark's native expressions, so they run inside
whole-stage code generation with no Python in the plan.  Each takes and returns
a ``Column``; null stays null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunning import specs

# Any character above U+00FF: such a value cannot be a Latin-1 misreading.
_ABOVE_LATIN1 = r"[^\x{00}-\x{FF}]"


def repair_mojibake(c: Column) -> Column:
    """Undo one round of UTF-8 bytes misread as Latin-1 (``CafÃ©`` -> ``Café``).

    The value is re-encoded as Latin-1 and the bytes are decoded as UTF-8.  When
    the value holds a character above U+00FF, or its bytes are not valid UTF-8,
    it is returned unchanged.  ASCII text is a fixed point.
    """
    ascii_only = F.octet_length(c) == F.length(c)
    latin1_only = ~c.rlike(_ABOVE_LATIN1)
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(ascii_only, c).otherwise(F.coalesce(F.when(latin1_only, decoded), c))


def trim_spaces(c: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other white space stay."""
    return F.trim(c)


def strip_junk_suffix(c: Column, chars: str = specs.JUNK_SUFFIX_CHARS) -> Column:
    """Remove one trailing run of junk characters, then end spaces again.

    ``rtrim`` with a character set removes exactly the longest suffix made of
    those characters, that is the one trailing run.
    """
    return F.trim(F.rtrim(c, F.lit(chars)))


def nullify_placeholders(c: Column, tokens: Iterable[str] = specs.PLACEHOLDER_TOKENS) -> Column:
    """Null out values that, upper-cased, are one of the placeholder tokens.

    Values with more characters than the longest token cannot match and skip the
    upper-casing.
    """
    tokens = list(tokens)
    longest = max(len(t) for t in tokens)
    return F.when((F.length(c) > longest) | ~F.upper(c).isin(tokens), c)


def collapse_spaces(c: Column) -> Column:
    """Shrink each run of U+0020 spaces to a single space."""
    return F.when(c.contains("  "), F.regexp_replace(c, " {2,}", " ")).otherwise(c)


def is_categorical(name: str, fragments: Iterable[str] = specs.CATEGORICAL_NAME_FRAGMENTS) -> bool:
    """True when a column's name marks it as a categorical label to lower-case."""
    lowered = name.lower()
    return any(f in lowered for f in fragments)


def clean_stages(lower: bool = False) -> list:
    """The cleaning chain as successive stages (Column -> Column).

    Run as separate projections, each stage's result is computed once even
    where the next stage reads it twice.
    """
    stages = [
        repair_mojibake,
        lambda c: strip_junk_suffix(trim_spaces(c)),
        nullify_placeholders,
        collapse_spaces,
    ]
    if lower:
        stages.append(F.lower)
    return stages


def clean_text(c: Column, lower: bool = False) -> Column:
    """The full cleaning chain for one string value, in its fixed order.

    repair -> trim -> strip junk suffix (and trim) -> null placeholders ->
    collapse spaces -> lower-case (categorical columns only).  The chain is not
    idempotent: ``'abc# !'`` becomes ``'abc#'`` and ``'N/A#'`` becomes null.
    """
    out = collapse_spaces(nullify_placeholders(strip_junk_suffix(trim_spaces(repair_mojibake(c)))))
    return F.lower(out) if lower else out
