"""Jobs over the tables inside text documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.document_tables import document_tables
from quire.operators.partitioning import salted_join
from quire.plans.ingest import _publish, routed_files
from quire.session import store_path
from quire.sources.outputs import Outputs
from quire.sources.store import new_batch


def document_outputs(spark: SparkSession) -> Outputs:
    """The stores that ``recover_document_tables`` publishes to.

    ``plans.sql.open_workbook`` opens one document's tables from them for SQL.
    """
    return Outputs(store_path(spark, "document_tables"))


def recover_document_tables(spark: SparkSession, root: str) -> DataFrame:
    """Recover and publish the tables of all allowed CSV files and HTML pages of the inbox."""
    uris, rec = document_tables(routed_files(spark, root).filter(F.col("route") == "text"))
    outputs, batch_id = document_outputs(spark), new_batch()
    untitled = rec.loaded.select("uri", "sheet_idx", F.lit(None).cast("string").alias("title"))
    _publish(rec, untitled, outputs, uris, batch_id)
    cells, columns = outputs.tables.read_batch(spark, batch_id), outputs.columns.read_batch(spark, batch_id)
    typed = salted_join(cells, columns.drop("title"), ["uri", "table_name", "col_idx"], spread_by=F.col("row"))
    return typed.select(
        "uri", "table_name", "row", "col_idx", "name", "original_name", "type", "v_long", "v_double", "v_string"
    )
