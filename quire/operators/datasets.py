"""Relations between recovered tables: shared columns and join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import numbers
from quire.operators.tables import CELL_KEY, COLUMN_KEY, SHEET_KEY, Recovery


def united_cells(rec: Recovery) -> DataFrame:
    """Cells of all tables, those with the same set of column names as one dataset.

    A column's type holds for its whole dataset; tables without any value in
    that column have no say.  Text keeps its original form.
    """
    columns = rec.loaded_columns.select(*COLUMN_KEY, "name", "type", "n_values")
    datasets = columns.groupBy(*SHEET_KEY).agg(F.sort_array(F.collect_list("name")).alias("dataset"))
    columns = columns.join(datasets, SHEET_KEY)
    has = F.col("n_values") > 0
    types = columns.groupBy("dataset", "name").agg(
        F.when(F.count_if(has) == 0, "VARCHAR")
        .when(F.bool_and(~has | (F.col("type") == "BIGINT")), "BIGINT")
        .when(F.bool_and(~has | (F.col("type") != "VARCHAR")), "DOUBLE")
        .otherwise("VARCHAR").alias("type")
    )
    typed = columns.drop("type").join(types, ["dataset", "name"]).select(*COLUMN_KEY, "dataset", "name", "type")
    v, kind = F.col("value"), F.col("type")
    return rec.grid(typed, rec.extracted.select(*CELL_KEY, "value")).select(
        "dataset", "uri", "table_name", "row", "name", "type",
        F.when(kind == "BIGINT", numbers.parse_long(v)).alias("v_long"),
        F.when(kind == "DOUBLE", numbers.parse_double(v)).alias("v_double"),
        F.when(kind == "VARCHAR", v).alias("v_string"),
    )


def dataset_table(cells: DataFrame, dataset: list[str]) -> DataFrame:
    """One dataset of ``united_cells`` as an ordinary table: source workbook and table, then its columns."""
    cells = cells.filter(F.col("dataset") == F.array(*map(F.lit, dataset)))
    types = {r["name"]: r["type"] for r in cells.select("name", "type").distinct().collect()}
    value = {"BIGINT": "v_long", "DOUBLE": "v_double", "VARCHAR": "v_string"}
    columns = [F.max(F.when(F.col("name") == n, F.col(value[types[n]]))).alias(n) for n in dataset if n in types]
    rows = cells.groupBy(F.col("uri").alias("source_uri"), F.col("table_name").alias("source_table"), "row")
    return rows.agg(F.count(F.lit(1)).alias("n_cells__"), *columns).drop("row", "n_cells__")


def join_keys(rec: Recovery) -> DataFrame:
    """Column pairs of a workbook's tables where every source value is one of the target's unique values.

    Values are counted per column first; only distinct values of a column
    then meet the columns that identify their tables' rows, value by value.
    """
    cells = rec.typed_cells.filter("v_double is null")
    values = cells.groupBy(*COLUMN_KEY, "v_long", "v_string").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    columns = rec.loaded_columns.select(*COLUMN_KEY, "table_name", "name", "n_rows")
    counted = values.groupBy(*COLUMN_KEY).agg(F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("n_cells"))
    described = columns.join(counted, COLUMN_KEY).checkpoint()
    unique = described.filter("n_values = n_rows and n_cells = n_rows")
    targets = values.join(unique.select(*COLUMN_KEY), COLUMN_KEY, "left_semi")

    s, t = values.alias("s"), targets.alias("t")
    same = F.col("s.v_long").eqNullSafe(F.col("t.v_long")) & F.col("s.v_string").eqNullSafe(F.col("t.v_string"))
    met = s.join(t, (F.col("s.uri") == F.col("t.uri")) & same & (F.col("s.sheet_idx") != F.col("t.sheet_idx")))
    shared = met.groupBy(
        "s.uri", "s.sheet_idx", "s.col_idx", F.col("t.sheet_idx").alias("t_sheet"), F.col("t.col_idx").alias("t_col")
    ).agg(F.count(F.lit(1)).alias("n_shared"))
    target = unique.select(
        "uri", F.col("sheet_idx").alias("t_sheet"), F.col("col_idx").alias("t_col"),
        F.col("table_name").alias("target_table"), F.col("name").alias("target_name"), F.col("n_rows").alias("t_rows"),
    )
    found = shared.join(described, COLUMN_KEY).filter("n_shared = n_values")
    return found.join(target, ["uri", "t_sheet", "t_col"]).select(
        "uri", "table_name", "name", "target_table", "target_name", "n_values",
        (F.col("n_values") / F.col("t_rows")).alias("share"),
    )
