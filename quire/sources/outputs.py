"""The output stores of an ingestion run, below one root folder.

    chunks     uri, index, headings, text              (per document, index order)
    manifest   uri, doc_name, batch_id, written_at, status_json, metadata_json
    assets     uri, file_name, modified_at, content,   (raw bytes, before conversion;
               mime_type, from_content, route           the rest is null where it was not detected)
    tables     uri, table_name, row, col_idx, v_long, v_double, v_string
    columns    uri, table_name, title, col_idx, name, original_name, type

Every store is a ``BatchStore`` keyed by ``uri``: a batch that re-ingests a
file replaces everything earlier batches wrote for it, in every store.  The
manifest has the same shape as the status sidecars, so every reader of
sidecars also reads a manifest written here.
"""

from __future__ import annotations

import os

from quire.sources.store import BatchStore

CHUNKS = "uri string, index int, headings array<string>, text string"
MANIFEST = (
    "uri string, doc_name string, batch_id bigint, written_at timestamp, "
    "status_json string, metadata_json string"
)
ASSETS = (
    "uri string, file_name string, modified_at timestamp, content binary, "
    "mime_type string, from_content boolean, route string"
)
TABLE_CELLS = (
    "uri string, table_name string, row bigint, col_idx int, v_long bigint, v_double double, v_string string"
)
TABLE_COLUMNS = (
    "uri string, table_name string, title string, col_idx int, name string, original_name string, type string"
)


class Outputs:
    """Named stores below ``root``."""

    def __init__(self, root: str):
        self.root = root
        # A document's chunks are made by one task and each file's bytes are
        # one row, so neither store needs a shuffle to keep keys together.
        self.chunks = BatchStore(os.path.join(root, "chunks"), CHUNKS, order=["uri", "index"], cluster=False)
        self.manifest = BatchStore(os.path.join(root, "manifest"), MANIFEST)
        # Sorted by route, so that reading one route skips the bytes of the others.
        self.assets = BatchStore(os.path.join(root, "assets"), ASSETS, order=["route", "uri"], cluster=False)
        self.tables = BatchStore(os.path.join(root, "tables"), TABLE_CELLS, order=["uri", "table_name", "row", "col_idx"])
        self.columns = BatchStore(os.path.join(root, "columns"), TABLE_COLUMNS, order=["uri", "table_name", "col_idx"])
