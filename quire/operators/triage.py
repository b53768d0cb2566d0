"""Triage of inbox files: type detection, routing and quarantine.

Detection looks at content first: PDF and PNG signatures are matched on the
JVM; a small Arrow-batched helper reads the directories of ZIP containers,
which the JVM cuts from the ends of files starting with 'PK' (every other row
sends a null).  When content decides nothing, the extension does, through a fixed,
case-insensitive map.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quire.functions.uri import last_extension, stem
from quire.operators.partitioning import salted_join

PDF = "application/pdf"
PNG = "image/png"
ZIP = "application/zip"
DOCX = "application/vnd.openxmlformats-officedocument.wordprocessingml.document"
XLSX = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
ODT = "application/vnd.oasis.opendocument.text"
ODS = "application/vnd.oasis.opendocument.spreadsheet"
DOC = "application/msword"
XLS = "application/vnd.ms-excel"
OCTET = "application/octet-stream"

# File extension (lower case) -> MIME type, used when content decides nothing.
EXTENSION_TYPES = {
    "txt": "text/plain",
    "md": "text/markdown",
    "eml": "message/rfc822",
    "html": "text/html",
    "htm": "text/html",
    "csv": "text/csv",
    "pdf": PDF,
    "docx": DOCX,
    "odt": ODT,
    "xlsx": XLSX,
    "ods": ODS,
    "doc": DOC,
    "xls": XLS,
    "png": PNG,
    "zip": ZIP,
}

# Types routed to the workbook and PDF paths; other allowed types are text.
SPREADSHEET_TYPES = (XLS, XLSX, ODS)
PDF_TYPES = (PDF,)

PDF_MAGIC = b"%PDF-"
PNG_MAGIC = b"\x89PNG\r\n\x1a\n"
ZIP_MAGIC = b"PK"
# Marks the record at the end of a ZIP file; with the longest comment, it starts this far from the end.
ZIP_END = "PK\x05\x06"
ZIP_TAIL = 22 + 65_535
# Two records that large archives have between their directory and the end record.
ZIP64_RECORDS = 76
# Length of a member's header with the name "mimetype", and with up to 255 bytes that follow.
MEMBER_HEADER = 38
ZIP_START = MEMBER_HEADER + 255


def _zip_type(archive: bytes | None, start: bytes | None) -> str | None:
    """The type of a ZIP container from its directory (or all of it) and its first bytes."""
    if archive is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as zf:
            names = zf.namelist()
            if any(n.startswith("word/") for n in names):
                return DOCX
            if any(n.startswith("xl/") for n in names):
                return XLSX
            if "mimetype" not in names:
                return ZIP
            if start is None:
                named = zf.read("mimetype")
            else:
                info = zf.getinfo("mimetype")
                named = start[MEMBER_HEADER:MEMBER_HEADER + info.file_size]
                if zlib.crc32(named) != info.CRC:
                    return None
            return named.decode("ascii", "replace").strip() or ZIP
    except Exception:
        return None


@F.pandas_udf(StringType())
def zip_container_type(archive: pd.Series, start: pd.Series) -> pd.Series:
    """MIME type of a readable ZIP container, null when it is not one."""
    return pd.Series(map(_zip_type, archive, start), index=archive.index, dtype=object)


def zip_directory(content: Column) -> Column:
    """The end of a ZIP file from its list of members on; null if the file has no end record.

    The end record is the last one in the file's last 64 KiB, and names the
    length of the list before it.
    """
    tail = F.decode(F.substring(content, -ZIP_TAIL, ZIP_TAIL), "ISO-8859-1")
    record = F.substring_index(tail, ZIP_END, -1)
    size = sum(F.ascii(F.substring(record, 9 + k, 1)).cast("bigint") * 256**k for k in range(4))
    length = F.length(record) + len(ZIP_END) + size + ZIP64_RECORDS
    # A length beyond the file stands for all of it.
    length = F.least(length, F.length(content).cast("bigint")).cast("int")
    return F.when(tail.contains(ZIP_END), F.substring(content, -length, length))


def _zip_parts(content: Column) -> tuple[Column, Column]:
    """What Python needs of a ZIP file to tell its type.

    That is its directory and its first bytes, where office formats name
    their type.  Only a file that names it elsewhere goes there whole.
    """
    directory = zip_directory(content)
    header = F.substring(content, 1, MEMBER_HEADER)
    # Signature, version, flags (no sizes after the data), no compression, up to 255 bytes, and the name.
    plain_first = F.hex(header).rlike(rf"^504B0304.{{5}}[0-7]..0000.{{24}}..00000008000000{b'mimetype'.hex().upper()}$")
    elsewhere = F.decode(directory, "ISO-8859-1").contains("mimetype") & ~plain_first
    return F.when(elsewhere, content).otherwise(directory), F.when(~elsewhere, F.substring(content, 1, ZIP_START))


def _starts(content: Column, magic: bytes) -> Column:
    return F.substring(content, 1, len(magic)) == F.lit(bytearray(magic))


def extension_type(file_name: Column) -> Column:
    """MIME type the extension alone gives (octet-stream when unknown)."""
    ext = last_extension(file_name)
    mapping = F.create_map(*[F.lit(x) for kv in EXTENSION_TYPES.items() for x in kv])
    return F.coalesce(mapping[ext], F.lit(OCTET))


def detect_mime(files: DataFrame) -> DataFrame:
    """Add ``mime_type`` and ``from_content`` to ``(uri, file_name, content, ...)``."""
    content = F.col("content")
    zipped = zip_container_type(*_zip_parts(F.when(_starts(content, ZIP_MAGIC), content)))
    by_content = (
        F.when(_starts(content, PDF_MAGIC), F.lit(PDF))
        .when(_starts(content, PNG_MAGIC), F.lit(PNG))
        .otherwise(zipped)
    )
    return files.withColumn("_by_content", by_content).withColumns(
        {
            "mime_type": F.coalesce(F.col("_by_content"), extension_type(F.col("file_name"))),
            "from_content": F.col("_by_content").isNotNull(),
        }
    ).drop("_by_content")


def route(mime_type: Column, allowed: Column) -> Column:
    return (
        F.when(~allowed, F.lit("unsupported"))
        .when(mime_type.isin(*PDF_TYPES), F.lit("pdf"))
        .when(mime_type.isin(*SPREADSHEET_TYPES), F.lit("xlsx"))
        .otherwise(F.lit("text"))
    )


# Largest allow-list that is broadcast; a longer one is shuffle-joined.
MAX_BROADCAST_TYPES = 100_000


def route_documents(detected: DataFrame, mime_allow: DataFrame) -> DataFrame:
    """Add ``route``: the allowed list first, then pdf, xlsx or text.

    The allowed list is a configuration table (a dozen rows in practice); it
    is counted first and broadcast only under ``MAX_BROADCAST_TYPES`` types.
    """
    allow = mime_allow.select("mime_type").distinct().withColumn("_allowed", F.lit(True))
    if allow.count() <= MAX_BROADCAST_TYPES:
        allow = F.broadcast(allow)
    routed = detected.join(allow, "mime_type", "left")
    return routed.withColumn(
        "route", route(F.col("mime_type"), F.coalesce(F.col("_allowed"), F.lit(False)))
    ).drop("_allowed")


def detected_from(from_content: Column) -> Column:
    return F.when(from_content, F.lit("content")).otherwise(F.lit("extension fallback"))


def unsupported_detail(mime_type: Column) -> Column:
    return F.format_string("MIME type '%s' is not in the configured whitelist.", mime_type)


def triage(inbox: DataFrame, mime_allow: DataFrame) -> DataFrame:
    """Every inbox file with type, route and quarantine fields."""
    files = inbox.select("uri", "file_name", "length", "content")
    routed = route_documents(detect_mime(files), mime_allow)
    q = F.col("route") == "unsupported"
    return routed.select(
        "uri", "file_name", stem(F.col("file_name")).alias("doc_name"), "length", "mime_type", "from_content",
        "route", q.alias("quarantined"),
        F.when(q, detected_from(F.col("from_content"))).alias("detected_from"),
        F.when(q, unsupported_detail(F.col("mime_type"))).alias("detail"),
    )


def quarantine_unsupported(triaged: DataFrame) -> DataFrame:
    return triaged.filter("quarantined").select(
        "uri", "doc_name", F.lit("failed").alias("status"), F.lit("unsupported_mime_type").alias("reason"),
        "detail", "mime_type", "detected_from",
    )


def mime_mismatch_report(inbox: DataFrame) -> DataFrame:
    det = detect_mime(inbox.select("uri", "file_name", "content"))
    ext_type = extension_type(F.col("file_name"))
    return det.filter(F.col("from_content") & (F.col("mime_type") != ext_type)).select(
        "uri", last_extension(F.col("file_name")).alias("extension"), ext_type.alias("extension_type"), "mime_type"
    )


def route_volume(triaged: DataFrame) -> DataFrame:
    return triaged.groupBy("route", "mime_type").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes"), F.max("length").alias("max_bytes")
    )


def duplicate_content_files(inbox: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's, grouped by SHA-256.

    Group facts come from an aggregation; files meet them through a salted
    join, so one content copied a million times spreads over many tasks.
    """
    hashed = inbox.filter(F.col("length") > 0).select("uri", F.sha2("content", 256).alias("content_sha256"))
    groups = (
        hashed.groupBy("content_sha256")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("uri").alias("canonical_uri"))
        .filter(F.col("group_size") >= 2)
    )
    dup = salted_join(hashed, groups, ["content_sha256"], spread_by=F.col("uri"))
    return dup.select(
        "uri", "content_sha256", "group_size", "canonical_uri", (F.col("uri") == F.col("canonical_uri")).alias("is_canonical")
    )
