"""Jobs that relate recovered tables to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import datasets
from quire.operators.tables import Recovery
from quire.plans.workbooks import RECOVERED_COLUMNS_SQL, recovery
from quire.sources.tables import read_table

UNITED_TABLES_SQL = "WITH workbook_sheets AS (SELECT DISTINCT uri, sheet_idx, sheet FROM report_cells)," + (
    RECOVERED_COLUMNS_SQL.replace("sheet_cells", "report_cells")
) + """,
col AS (SELECT t.*, b.table_name, b.n_rows, list_sort(list(t.name) OVER (PARTITION BY t.uri, t.sheet_idx)) AS dataset
        FROM typed t JOIN tbl b USING (uri, sheet_idx)),
kind AS (SELECT dataset, name,
                CASE WHEN count(*) FILTER (n_values > 0) = 0 THEN 'VARCHAR'
                     WHEN bool_and(type = 'BIGINT') FILTER (n_values > 0) THEN 'BIGINT'
                     WHEN bool_and(type <> 'VARCHAR') FILTER (n_values > 0) THEN 'DOUBLE' ELSE 'VARCHAR' END AS type
         FROM col GROUP BY ALL),
grid AS (SELECT c.uri, c.sheet_idx, c.col_idx, c.table_name, c.dataset, c.name, unnest(range(c.n_rows)) AS row FROM col c)
SELECT g.dataset, g.uri, g.table_name, g.row, g.name, k.type,
       CASE WHEN k.type = 'BIGINT' THEN try_cast(v.v AS BIGINT) END AS v_long,
       CASE WHEN k.type = 'DOUBLE' THEN try_cast(replace(v.v, '_', '') AS DOUBLE) END AS v_double,
       CASE WHEN k.type = 'VARCHAR' THEN v.value END AS v_string
FROM grid g JOIN kind k ON k.dataset = g.dataset AND k.name = g.name
     LEFT JOIN vals v ON v.uri = g.uri AND v.sheet_idx = g.sheet_idx AND v.col_idx = g.col_idx AND v.data_row = g.row
"""

JOIN_KEYS_SQL = "WITH " + RECOVERED_COLUMNS_SQL + """,
v AS (SELECT uri, sheet_idx, col_idx, type, coalesce(v_long::VARCHAR, v_string) AS value, count(*) AS n
      FROM cast_vals WHERE type <> 'DOUBLE' GROUP BY ALL),
col AS (SELECT t.uri, t.sheet_idx, t.col_idx, t.type, t.name, b.table_name, b.n_rows, count(*) AS n_values, max(v.n) AS most
        FROM typed t JOIN tbl b USING (uri, sheet_idx) JOIN v USING (uri, sheet_idx, col_idx)
        GROUP BY ALL)
SELECT s.uri, s.table_name, s.name, t.table_name AS target_table, t.name AS target_name, s.n_values,
       s.n_values / t.n_rows AS share
FROM col s JOIN col t ON s.uri = t.uri AND s.type = t.type AND s.sheet_idx <> t.sheet_idx
WHERE t.most = 1 AND t.n_values = t.n_rows
  AND NOT EXISTS (SELECT value FROM v WHERE v.uri = s.uri AND v.sheet_idx = s.sheet_idx AND v.col_idx = s.col_idx
                  EXCEPT SELECT value FROM v WHERE v.uri = t.uri AND v.sheet_idx = t.sheet_idx AND v.col_idx = t.col_idx)
"""


def unite_tables(spark: SparkSession, root: str) -> DataFrame:
    """Unite the tables of yearly reports that have the same columns.

    ``operators.datasets.dataset_table`` shows one of the datasets as a table for SQL.
    """
    cells = read_table(spark, root, "report_cells")
    sheets = cells.select("uri", "sheet_idx", "sheet").distinct().withColumn("error", F.lit(None).cast("string"))
    return datasets.united_cells(Recovery(sheets, cells))


def join_keys(spark: SparkSession, root: str) -> DataFrame:
    """Columns over which the tables of an archived workbook can be joined."""
    return datasets.join_keys(recovery(spark, root))
