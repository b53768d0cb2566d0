"""The inbox folder listing keeps every regular file, however it is named."""

from __future__ import annotations

import os

from quire.sources.folder import list_folder, scan_inbox


def make_inbox(root) -> str:
    folder = os.path.join(str(root), "inbox")
    os.makedirs(os.path.join(folder, "sub"))
    files = {
        "report.PDF": b"%PDF-1.4 made up for the test",
        "empty.txt": b"",
        ".hidden": b"x",
        "_underscore.md": b"# t",
        ".~lock.book.xlsx#": b"lock",
        "a b+c%.txt": b"odd name",
        "frå.csv": b"a,b\n",
        "README": b"no extension",
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    with open(os.path.join(folder, "sub", "nested.txt"), "wb") as fh:
        fh.write(b"not listed")
    os.utime(os.path.join(folder, "README"), ns=(1_700_000_000_123_456_000, 1_700_000_000_123_456_000))
    return folder


def test_listing_keeps_empty_hidden_and_odd_names_but_not_subfolders(spark, tmp_path):
    folder = make_inbox(tmp_path)
    rows = {r.file_name: r for r in list_folder(spark, folder).collect()}
    assert set(rows) == {
        "report.PDF", "empty.txt", ".hidden", "_underscore.md", ".~lock.book.xlsx#", "a b+c%.txt", "frå.csv", "README"
    }
    assert rows["empty.txt"].length == 0
    assert rows["README"].modified_at.microsecond == 123456


def test_scan_inbox_names_and_uris(spark, tmp_path):
    folder = make_inbox(tmp_path)
    got = {r.file_name: r for r in scan_inbox(spark, folder, uri_folder="/srv/inbox").collect()}
    assert got["a b+c%.txt"].uri == "file:///srv/inbox/a%20b%2Bc%25.txt"
    assert got["frå.csv"].uri == "file:///srv/inbox/fr%C3%A5.csv"
    assert (got["report.PDF"].doc_name, got["report.PDF"].extension) == ("report", "pdf")
    assert (got[".hidden"].doc_name, got[".hidden"].extension) == (".hidden", "")
    assert (got["README"].doc_name, got["README"].extension) == ("README", "")
    own = {r.file_name: r.uri for r in scan_inbox(spark, folder).collect()}
    assert own["README"] == "file://" + os.path.join(folder, "README")
