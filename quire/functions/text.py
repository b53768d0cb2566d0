"""Text predicates that follow Python's rules rather than Spark's defaults.

Spark's ``trim`` removes spaces only and ``$`` also matches before a final
newline, so stripping and whole-string matching are spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode whitespace plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def py_strip(col: Column) -> Column:
    """Remove surrounding whitespace the way Python's ``str.strip()`` does."""
    # The look-behind starts each run of white space once, so long runs inside
    # a text cost no more than their length.
    return F.regexp_replace(col, rf"^{_WS}++|(?<!{_WS}){_WS}++\z", "")


def is_blank(col: Column) -> Column:
    """True when the text is empty after stripping whitespace."""
    return ~col.rlike(_WS.replace("[", "[^", 1))
