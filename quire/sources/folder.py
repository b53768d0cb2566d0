"""Listing of an inbox folder as a Spark data source.

Spark's ``binaryFile`` reader leaves out empty files and names starting
with '.' or '_', which an inbox must still account for.  This source lists
the names of regular files directly inside each given folder (no recursion,
no symlinked files), one folder per partition, on the executors: the driver
only plans.  Reading names is quick; sizes, modification times (in
microseconds) and contents are read by as many tasks as there are cores.

    list_folder(spark, "/srv/inbox")                  # names, sizes and times
    read_files(list_folder(spark, "/srv/inbox"))      # and contents

``paths`` is a comma-separated list of folders on a file system every
executor mounts.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, StructField, StructType

from quire.functions.uri import file_extension, path_to_uri, stem

NAMES_SCHEMA = "path string, file_name string"
LISTING_SCHEMA = "path string, file_name string, length bigint, modified_at timestamp"
_LISTING_ARROW = pa.schema([
    ("path", pa.string()), ("file_name", pa.string()), ("length", pa.int64()), ("modified_at", pa.timestamp("us", "UTC")),
])
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class _FolderReader(DataSourceReader):
    def __init__(self, folders: list[str]):
        self.folders = folders

    def partitions(self):
        return [InputPartition(folder) for folder in self.folders]

    def read(self, partition):
        folder = os.path.abspath(partition.value)
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file(follow_symlinks=False):
                    yield (os.path.join(folder, entry.name), entry.name)


class FolderListing(DataSource):
    """Regular files directly inside the folders named by the ``paths`` option."""

    @classmethod
    def name(cls) -> str:
        return "quire_folder"

    def schema(self) -> str:
        return NAMES_SCHEMA

    def reader(self, schema):
        paths = self.options.get("paths") or self.options.get("path") or ""
        folders = [p.strip() for p in paths.split(",") if p.strip()]
        if not folders:
            raise ValueError("quire_folder needs the 'paths' option")
        return _FolderReader(folders)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for file in batch.to_pylist():
            try:
                st = os.stat(file["path"], follow_symlinks=False)
            except FileNotFoundError:  # removed since its name was read
                continue
            rows.append(file | {
                "length": st.st_size, "modified_at": _EPOCH + dt.timedelta(microseconds=st.st_mtime_ns // 1000)})
        yield pa.RecordBatch.from_pylist(rows, schema=_LISTING_ARROW)


def list_folder(spark: SparkSession, *folders: str) -> DataFrame:
    """``(path, file_name, length, modified_at)`` of every regular file in ``folders``."""
    spark.dataSource.register(FolderListing)
    names = spark.read.format(FolderListing.name()).option("paths", ",".join(folders)).load()
    return names.repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(_measure, LISTING_SCHEMA)


def read_files(listing: DataFrame) -> DataFrame:
    """Add ``content``, the bytes at each row's ``path``.

    A file removed since it was listed is left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, path in enumerate(batch.column("path").to_pylist()):
                try:
                    with open(path, "rb") as file:
                        content = file.read()
                except FileNotFoundError:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(k, 1).columns, pa.array([content], pa.binary())], names=[*batch.schema.names, "content"])

    return listing.mapInArrow(read, StructType([*listing.schema, StructField("content", BinaryType())]))


def scan_inbox(spark: SparkSession, folder: str, uri_folder: str | None = None, with_path: bool = False) -> DataFrame:
    """Every regular file of the inbox folder with canonical URI, name, stem and extension.

    URIs name the file under ``uri_folder`` when given (the inbox's
    canonical location, when executors mount it elsewhere), else under
    ``folder`` itself.  ``with_path`` adds the path that ``read_files`` needs.
    """
    listing = list_folder(spark, folder)
    name = F.col("file_name")
    if uri_folder is None:
        path = F.col("path")
    else:
        path = F.concat(F.lit(uri_folder.rstrip("/") + "/"), name)
    return listing.select(
        path_to_uri(path).alias("uri"),
        name,
        stem(name).alias("doc_name"),
        file_extension(name).alias("extension"),
        "length",
        "modified_at",
        *(["path"] if with_path else []),
    )
