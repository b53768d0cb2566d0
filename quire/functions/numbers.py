"""Number grammar for recovered table cells.

A column is BIGINT when every stripped value is an optional '-' and ASCII
digits that fit a signed 64-bit integer; DOUBLE when every value is a decimal
number in Python's float syntax (optional sign, '.', exponent, single '_'
between digits) or nan/inf/infinity; otherwise VARCHAR.  The decision is made
with regular expressions, because Spark's cast accepts forms such as '1d'
and '0x1p3' that the grammar rejects, and rejects '1_000' and '-nan'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import py_strip

INTEGER_PATTERN = r"^-?[0-9]+\z"
_DIGITS = r"[0-9](?:_?[0-9])*"
DOUBLE_PATTERN = (
    rf"(?i)^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
    r"|nan|inf|infinity)\z"
)


def is_long(value: Column) -> Column:
    """Digits with an optional '-', fitting a signed 64-bit integer."""
    s = py_strip(value)
    return s.rlike(INTEGER_PATTERN) & s.try_cast("bigint").isNotNull()


def parse_long(value: Column) -> Column:
    """Integer of a stripped value ('007' is 7); null when it does not fit."""
    return py_strip(value).try_cast("bigint")


def is_double(value: Column) -> Column:
    return py_strip(value).rlike(DOUBLE_PATTERN)


def parse_double(value: Column) -> Column:
    """Python ``float()`` of a value that matches the double grammar:
    underscores dropped, nan/inf spelled out, signs kept."""
    s = F.lower(F.regexp_replace(py_strip(value), "_", ""))
    unsigned = F.regexp_replace(s, r"^[+-]", "")
    negative = s.startswith("-")
    return (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(
            unsigned.isin("inf", "infinity"),
            F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(s.try_cast("double"))
    )
