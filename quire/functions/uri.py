"""Canonical file URIs.

A canonical URI is ``file://`` plus the absolute path percent-encoded as
UTF-8, keeping ``/``, ASCII letters, digits and ``-._~`` (space is ``%20``,
``+`` is ``%2B``).  Spark's ``url_encode`` follows form rules (space becomes
``+``, ``*`` stays, ``~`` and ``/`` are escaped), so it is corrected here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a URI that is already canonical: only unreserved bytes, '/' and
# well-formed %XX escapes after the scheme.
CANONICAL_URI_PATTERN = r"^file://(?:[A-Za-z0-9/._~-]|%[0-9A-Fa-f]{2})*$"


# The same rule as SQL text (DuckDB dialect), for reference queries that
# state what a job returns: ``{col}`` is the column holding the URI.
CANONICAL_URI_SQL = (
    "CASE WHEN regexp_full_match({col}, '^file://(?:[A-Za-z0-9/._~-]|%[0-9A-Fa-f]{{2}})*$') THEN {col} "
    "ELSE 'file://' || replace(url_encode(regexp_replace({col}, '^file://', '')), '%2F', '/') END"
)


def encode_path(path: Column) -> Column:
    """Percent-encode a path, keeping '/', letters, digits and '-._~'."""
    enc = F.url_encode(path)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


def path_to_uri(path: Column) -> Column:
    """Absolute local path -> canonical ``file://`` URI."""
    return F.concat(F.lit("file://"), encode_path(path))


def canonical_uri(uri: Column) -> Column:
    """Canonical form of an arrival URI that may be given unencoded.

    Already-canonical URIs pass through; anything else (raw spaces, '+',
    non-ASCII letters) has the text after ``file://`` percent-encoded.
    """
    raw_path = F.regexp_replace(uri, r"^file://", "")
    return F.when(uri.rlike(CANONICAL_URI_PATTERN), uri).otherwise(path_to_uri(raw_path))


def uri_file_name(uri: Column) -> Column:
    """Decoded last path segment of a canonical URI."""
    return F.url_decode(F.regexp_extract(uri, r"([^/]*)$", 1))


def _has_extension(file_name: Column) -> Column:
    """True when the name has a '.' that is not its only, leading one."""
    only_leading_dot = file_name.startswith(".") & (F.instr(F.substring(file_name, 2, 1 << 30), ".") == 0)
    return file_name.contains(".") & ~only_leading_dot


def stem(file_name: Column) -> Column:
    """File name without its last '.extension' ('a.tar.gz' gives 'a.tar');
    a name without one is kept whole ('.bashrc', 'README')."""
    return F.when(_has_extension(file_name), F.regexp_replace(file_name, r"\.[^.]*$", "")).otherwise(
        file_name
    )


def file_extension(file_name: Column) -> Column:
    """Lower-cased part after the last '.'; '' when there is none or the
    name starts with its only '.' (a hidden file without extension)."""
    after_dot = F.regexp_extract(file_name, r"\.([^.]*)$", 1)
    return F.when(_has_extension(file_name), F.lower(after_dot)).otherwise(F.lit(""))


def last_extension(file_name: Column) -> Column:
    """Lower-cased part after the last '.', or '' when there is no '.'."""
    return F.when(file_name.contains("."), F.lower(F.regexp_extract(file_name, r"\.([^.]*)$", 1))).otherwise(
        F.lit("")
    )
