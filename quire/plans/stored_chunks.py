"""Jobs that keep the chunk store in line with the status records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import manifest as M
from quire.operators import search
from quire.plans.ledger import LATEST_RECORDS_SQL
from quire.session import store_path
from quire.sources.store import BatchStore, new_batch
from quire.sources.tables import SCHEMAS, read_table

STALE_CHUNKS_SQL = "WITH " + LATEST_RECORDS_SQL + """,
c AS (SELECT DISTINCT uri, batch_id, "index" FROM chunk_store)
SELECT lm.uri, any_value(lm.batch_id) AS status_batch,
       any_value(CASE WHEN j IS NULL THEN 'in_progress' ELSE json_extract_string(j, '$.status') END) AS state,
       max(c.batch_id) FILTER (c.batch_id < lm.batch_id) AS chunk_batch,
       count(*) FILTER (c.batch_id < lm.batch_id) AS n_stale,
       count(*) FILTER (c.batch_id = lm.batch_id) AS n_current
FROM lm JOIN c USING (uri) GROUP BY lm.uri HAVING n_stale > 0
"""

CURRENT_CHUNKS_SQL = """
SELECT DISTINCT c.* FROM chunk_store c
JOIN (SELECT uri, max(batch_id) AS batch_id FROM sidecars GROUP BY uri) s
  ON c.uri = s.uri AND c.batch_id = s.batch_id
"""

BEST_CHUNKS_SQL = "WITH corpus AS (" + CURRENT_CHUNKS_SQL + """),
c AS (SELECT uri, "index", list_transform(regexp_extract_all(text, '[\\p{L}\\p{Nd}]+'), lambda w: lower(w)) AS ws FROM corpus),
q AS (SELECT DISTINCT question_id, unnest(list_transform(regexp_extract_all(question, '[\\p{L}\\p{Nd}]+'), lambda w: lower(w))) AS w
      FROM questions),
p AS (SELECT uri, "index", len(ws) AS l, unnest(ws) AS w FROM c),
f AS (SELECT uri, "index", l, w, count(*) AS f FROM p GROUP BY ALL),
d AS (SELECT w, count(*) AS d FROM f GROUP BY w),
s AS (SELECT q.question_id, f.uri, f."index",
             round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
      FROM q JOIN f USING (w) JOIN d USING (w), (SELECT count(*) AS n, avg(len(ws)) AS a FROM c) GROUP BY ALL),
r AS (SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, uri, "index"))::INT AS rank,
             uri, "index", score FROM s)
SELECT * FROM r WHERE rank <= 10
"""


def current_chunks(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The chunks of each document's latest recorded batch, and all recorded documents."""
    current = read_table(spark, root, "sidecars").groupBy("uri").agg(F.max("batch_id").alias("batch_id"))
    chunks = read_table(spark, root, "chunk_store").join(current, ["uri", "batch_id"], "left_semi")
    return chunks.dropDuplicates(["uri", "batch_id", "index"]), current


def search_chunks(spark: SparkSession, root: str) -> DataFrame:
    """The ten best stored chunks for every question."""
    return search.search(read_table(spark, root, "questions"), current_chunks(spark, root)[0])


def stale_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that still have chunks of an older batch than their latest status record."""
    latest = M.with_status(M.latest_records(read_table(spark, root, "sidecars")))
    latest = latest.select("uri", F.col("batch_id").alias("status_batch"), "state")
    chunks = read_table(spark, root, "chunk_store").select("uri", "batch_id", "index").distinct()
    # Chunks are counted per document and batch first, so the join meets few rows.
    batches = chunks.groupBy("uri", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    older, same = F.col("batch_id") < F.col("status_batch"), F.col("batch_id") == F.col("status_batch")
    counted = batches.join(latest, "uri").groupBy("uri", "status_batch", "state").agg(
        F.max(F.when(older, F.col("batch_id"))).alias("chunk_batch"),
        F.coalesce(F.sum(F.when(older, F.col("n"))), F.lit(0)).alias("n_stale"),
        F.coalesce(F.sum(F.when(same, F.col("n"))), F.lit(0)).alias("n_current"),
    )
    return counted.filter("n_stale > 0")


def compact_chunk_store(spark: SparkSession, root: str) -> DataFrame:
    """The chunk store with the chunks of each document's latest recorded batch only.

    It is written as one new snapshot, each document's chunks together and in
    index order; readers of the old one are not disturbed.
    """
    chunks, current = current_chunks(spark, root)
    store = BatchStore(
        store_path(spark, "compact_chunk_store"), SCHEMAS["chunk_store"], order=["uri", "index"], cluster=False
    )
    batch_id = new_batch()
    store.write(chunks.repartition("uri"), current.select("uri"), batch_id)
    return store.read_batch(spark, batch_id)
