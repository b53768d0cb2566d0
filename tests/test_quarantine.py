"""Files of unsupported types are kept and recorded."""

from quire.plans import triage
from quire.session import store_path
from quire.sources.outputs import Outputs


def test_quarantine_archives_bytes_and_writes_statuses(spark, small):
    rows = triage.quarantine_unsupported(spark, small).collect()
    inbox = {r.uri: bytes(r.content) for r in spark.read.parquet(f"{small}/inbox.parquet").collect()}
    routes = {r.uri: r.route for r in triage.route_documents(spark, small).collect()}
    unsupported = {uri for uri, route in routes.items() if route == "unsupported"}
    assert unsupported and {r.uri for r in rows} == unsupported
    stored = Outputs(store_path(spark, "quarantine_unsupported"))
    batch = stored.manifest.last_batch(spark)
    kept = stored.assets.read_batch(spark, batch).collect()
    assert {r.uri: bytes(r.content) for r in kept} == {u: inbox[u] for u in unsupported}
    failed = stored.manifest.read_batch(spark, batch).filter("status_json like '%failed%'")
    assert {r.uri for r in failed.collect()} == unsupported
