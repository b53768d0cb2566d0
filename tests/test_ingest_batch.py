"""The batch pipeline agrees with the per-route jobs, keeps every file, and
gives the same rows when rerun."""

from __future__ import annotations

import pytest

from quire.plans import ingest, triage
from quire.sources.tables import read_table


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_batch_statuses_match_route_jobs_and_rerun(spark, request, sample):
    root = request.getfixturevalue(sample)
    first = {r.uri: r for r in ingest.ingest_batch(spark, root).collect()}
    inbox = {r.uri: r for r in read_table(spark, root, "inbox").select("uri", "file_name", "content").collect()}
    assert set(first) == set(inbox)

    prose = {r.uri: r for r in ingest.ingest_prose(spark, root).collect()}
    books = {r.uri: r for r in ingest.workbook_status(spark, root).collect()}
    quarantined = {r.uri: r for r in triage.quarantine_unsupported(spark, root).collect()}
    for uri, row in first.items():
        assert row.succeeded == (row.status == "ok")
        assert (row.reason is None) == (row.status == "ok")
        if row.route in ("pdf", "text"):
            assert (row.status, row.reason, row.n_chunks) == (prose[uri].status, prose[uri].reason, prose[uri].n_chunks)
        elif row.route == "xlsx":
            assert (row.status, row.reason) == (books[uri].status, books[uri].reason)
        else:
            assert (row.status, row.reason) == ("failed", "unsupported_mime_type")
            assert uri in quarantined
        if row.route != "xlsx":
            assert row.n_tables == 0

    again = {r.uri: tuple(r) for r in ingest.ingest_batch(spark, root).collect()}
    assert again == {u: tuple(r) for u, r in first.items()}


def test_manifest_and_assets_round_trip(spark, small):
    manifest = {r.uri: r for r in ingest.write_manifest(spark, small).collect()}
    batch = {r.uri: r for r in ingest.ingest_batch(spark, small).collect()}
    assert set(manifest) == set(batch)
    for uri, m in manifest.items():
        assert (m.status, m.reason) == (batch[uri].status, batch[uri].reason)
        assert m.has_metadata == (m.status != "failed")
        if m.reason not in ("no_data_tables_found", "some_sheets_failed"):
            assert m.failed_sheets is None
    inbox = {r.uri: r for r in read_table(spark, small, "inbox").collect()}
    assets = {r.uri: r for r in triage.archive_assets(spark, small).collect()}
    assert set(assets) == set(inbox)
    for uri, a in assets.items():
        assert bytes(a.content) == bytes(inbox[uri].content)
        assert (a.file_name, a.modified_at) == (inbox[uri].file_name, inbox[uri].modified_at)
