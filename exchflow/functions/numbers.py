"""Number parsing for text as printed in exchange reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def accounting_number(text: Column) -> Column:
    """Parse accounting-style text: ``(4,000)`` is -4000, ``12%`` is 12.

    Every shortest ``(x)`` becomes ``-x``, then every character other than a
    digit, ``.`` or ``-`` is deleted and the rest is read as a decimal number.
    An empty rest or one that is not a number (``--5``, ``1.2.3``) gives null.
    """
    negated = F.regexp_replace(text, r"\(([^)]*)\)", "-$1")
    kept = F.regexp_replace(negated, r"[^0-9.\-]", "")
    return F.when(kept.rlike(r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), kept.try_cast("double"))


def decimal_text(text: Column, strip_commas: bool = False) -> Column:
    """Parse plain decimal text to double; anything else (``inf``, ``1e5``, ``n/a``) is null."""
    value = F.regexp_replace(text, ",", "") if strip_commas else text
    return F.when(value.rlike(DECIMAL_PATTERN), F.trim(value).try_cast("double"))


def integer_text(text: Column, strip_commas: bool = False) -> Column:
    """Parse plain integer text to bigint; fractions and junk give null."""
    value = F.regexp_replace(text, ",", "") if strip_commas else text
    return F.when(value.rlike(INTEGER_PATTERN), F.trim(value).try_cast("bigint"))
