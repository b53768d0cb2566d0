"""How these operators hand whole texts to Python tasks, and split them into words.

Texts travel as UTF-8 bytes: ``bytes.lower`` changes A-Z only and
``bytes.split`` cuts at the six ASCII white-space characters, which are the
word rules used here, and both run at memory speed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.word_encoder import release_encoders
from quire.session import apply_recommended_conf

# Lower-cases A-Z, keeps a-z, 0-9 and everything beyond ASCII, and turns all
# other characters into spaces.
_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256)
)


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space, punctuation included."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return text.translate(_ALPHANUMERIC).split()


def body(text: str | Column) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def map_batches(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str, encodes: bool = False
) -> DataFrame:
    """``mapInArrow`` for functions that yield plain dicts of columns.

    Python workers outlive their tasks, and remember words for the next task
    that ``encodes`` texts; any other task frees that memory first.
    """
    apply_recommended_conf(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encodes:
            release_encoders()
        for columns in fn(batches):
            yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)
