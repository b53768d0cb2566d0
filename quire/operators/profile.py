"""Column profiles, workbook records and schema cards of recovered tables.

All profiles of all columns of all tables come from a handful of grouped
aggregations over ``typed_cells`` (partial aggregation on the map side, so a
hot table costs no more than any other), instead of a query per column.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quire.operators.tables import COLUMN_KEY, SHEET_KEY, Recovery, workbook_mime
from quire.functions.uri import stem, uri_file_name

TOP_K = 5
# Values that the sketch of a column's frequent values tracks.
SKETCH_ITEMS = 10_000
CARD_TOP_VALUES = 3
KIND_DATASET = "queryable_dataset"


def _values(rec: Recovery) -> DataFrame:
    return rec.typed_cells.select(*COLUMN_KEY, "v_long", "v_double", "v_string")


def profile_numeric(rec: Recovery) -> DataFrame:
    """Null count, extremes and mean of every BIGINT and DOUBLE column."""
    stats = _values(rec).groupBy(*COLUMN_KEY).agg(
        F.count("v_long").alias("n_long"),
        F.count("v_double").alias("n_double"),
        F.min("v_long").alias("min_long"),
        F.max("v_long").alias("max_long"),
        F.min("v_double").alias("min_double"),
        F.max("v_double").alias("max_double"),
        F.avg(F.coalesce(F.col("v_long").cast("double"), F.col("v_double"))).alias("avg"),
    )
    cols = rec.loaded_columns.filter(F.col("type").isin("BIGINT", "DOUBLE"))
    return cols.join(stats, COLUMN_KEY, "left").select(
        "uri", "table_name", "name", "type",
        (F.col("n_rows") - F.coalesce(F.col("n_long") + F.col("n_double"), F.lit(0))).alias("null_count"),
        F.when(F.col("type") == "BIGINT", F.col("min_long")).alias("min_long"),
        F.when(F.col("type") == "BIGINT", F.col("max_long")).alias("max_long"),
        F.when(F.col("type") == "DOUBLE", F.col("min_double")).alias("min_double"),
        F.when(F.col("type") == "DOUBLE", F.col("max_double")).alias("max_double"),
        "avg",
    )


def profile_text(rec: Recovery) -> DataFrame:
    """Null count and exact distinct count of every VARCHAR column."""
    stats = _values(rec).groupBy(*COLUMN_KEY).agg(
        F.count("v_string").alias("n_text"),
        F.count_distinct("v_string").alias("distinct_count"),
    )
    cols = rec.loaded_columns.filter(F.col("type") == "VARCHAR").drop("n_values")
    return cols.join(stats, COLUMN_KEY, "left").select(
        "uri", "table_name", "name",
        (F.col("n_rows") - F.coalesce("n_text", F.lit(0))).alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
    )


def distinct_values_approx(rec: Recovery, rsd: float = 0.01) -> DataFrame:
    """Null count and HyperLogLog++ distinct estimate of every VARCHAR column."""
    stats = _values(rec).groupBy(*COLUMN_KEY).agg(
        F.count("v_string").alias("n_text"),
        F.approx_count_distinct("v_string", rsd).alias("approx_distinct"),
    )
    cols = rec.loaded_columns.filter(F.col("type") == "VARCHAR")
    return cols.join(stats, COLUMN_KEY, "left").select(
        "uri", "table_name", "name",
        (F.col("n_rows") - F.coalesce("n_text", F.lit(0))).alias("null_count"),
        F.coalesce("approx_distinct", F.lit(0)).alias("approx_distinct"),
    )


def value_counts(rec: Recovery) -> DataFrame:
    """``(uri, sheet_idx, col_idx, value, count)`` of every VARCHAR column value."""
    return (
        _values(rec)
        .filter(F.col("v_string").isNotNull())
        .groupBy(*COLUMN_KEY, F.col("v_string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_values_by_column(rec: Recovery, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent values per VARCHAR column: count descending,
    then value in code-point order.  ``rank() <= k`` over value counts is
    planned as a partial group limit before the shuffle, so a column with
    many distinct values never lands whole in one task."""
    order = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("count").desc(), F.col("value").asc())
    return value_counts(rec).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_values(rec: Recovery) -> DataFrame:
    cols = rec.loaded_columns.filter(F.col("type") == "VARCHAR").select(*COLUMN_KEY, "table_name", "name")
    return top_values_by_column(rec).join(cols, COLUMN_KEY).select(
        "uri", "table_name", "name", F.col("rank").cast("int"), "value", "count"
    )


def top_values_approx(rec: Recovery) -> DataFrame:
    """Top values from one frequent-items sketch per column.

    A sketch tracks ``SKETCH_ITEMS`` values, so what is shuffled grows with
    the columns, not with their distinct values.  Counts are exact up to
    that many distinct values, and beyond it off by 0.03% of the column's
    values at most; values no more frequent than that may be missing.
    """
    top = F.expr(f"approx_top_k(v_string, {TOP_K}, {SKETCH_ITEMS})")
    found = _values(rec).filter(F.col("v_string").isNotNull()).groupBy(*COLUMN_KEY).agg(top.alias("top"))
    ranked = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("value"))))
    cols = rec.loaded_columns.filter(F.col("type") == "VARCHAR").select(*COLUMN_KEY, "table_name", "name")
    return found.join(cols, COLUMN_KEY).select("uri", "table_name", "name", F.posexplode(ranked).alias("pos", "t")).select(
        "uri", "table_name", "name", (F.col("pos") + 1).alias("rank"), "t.value", (-F.col("t.less")).alias("approx_count")
    )


def column_type_census(rec: Recovery) -> DataFrame:
    return (
        rec.loaded_columns.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("n_columns"),
            F.count_distinct("uri", "table_name").alias("n_tables"),
            F.count_if(F.col("n_values") == 0).alias("all_empty"),
        )
    )


def column_profiles(rec: Recovery) -> DataFrame:
    """One profile struct per column of a loaded table, keyed by column."""
    num = profile_numeric(rec).select(
        "uri", "table_name", "name", "null_count", "min_long", "max_long", "min_double", "max_double", "avg"
    )
    txt = profile_text(rec).select("uri", "table_name", "name", F.col("null_count").alias("t_null"), "distinct_count")
    tops = (
        top_values(rec)
        .groupBy("uri", "table_name", "name")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "value", "count"))).alias("tv"))
        .select("uri", "table_name", "name", F.transform("tv", lambda x: F.struct(x["value"].alias("value"), x["count"].alias("count"))).alias("top_values"))
    )
    key = ["uri", "table_name", "name"]
    cols = rec.loaded_columns.select("uri", "sheet_idx", "table_name", "col_idx", "name", "original_name", "type")
    return (
        cols.join(num, key, "left")
        .join(txt, key, "left")
        .join(tops, key, "left")
        .select(
            "uri", "sheet_idx", "table_name", "col_idx",
            F.struct(
                "name", "original_name", "type",
                F.coalesce("null_count", "t_null").alias("null_count"),
                "min_long", "max_long", "min_double", "max_double", "avg",
                "distinct_count",
                F.when(F.col("type") == "VARCHAR", F.coalesce("top_values", F.array())).alias("top_values"),
            ).alias("profile"),
        )
    )


def profile_tables(rec: Recovery, titles: DataFrame) -> DataFrame:
    """``(uri, sheet_idx, table)``: name, title, row count and ordered column profiles."""
    profiles = (
        column_profiles(rec)
        .groupBy("uri", "sheet_idx", "table_name")
        .agg(F.sort_array(F.collect_list(F.struct("col_idx", "profile"))).alias("cols"))
    )
    loaded = rec.loaded.join(titles.select("uri", "sheet_idx", "title"), SHEET_KEY, "left")
    return loaded.join(profiles, ["uri", "sheet_idx", "table_name"], "left").select(
        "uri", "sheet_idx",
        F.struct(
            "table_name", "title", F.col("n_rows").alias("row_count"),
            F.coalesce(F.col("cols.profile"), F.array()).alias("columns"),
        ).alias("table"),
    )


def profile_workbooks(rec: Recovery, background: DataFrame, titles: DataFrame) -> DataFrame:
    """One metadata record per readable workbook."""
    outcomes = rec.outcomes.groupBy("uri").agg(
        F.sort_array(F.collect_list(F.when(F.col("loaded"), F.struct("sheet_idx", "table_name")))).alias("ok"),
        F.sort_array(F.collect_list(F.when(~F.col("loaded"), F.struct("sheet_idx", "sheet")))).alias("bad"),
    )
    tables = (
        profile_tables(rec, titles)
        .groupBy("uri")
        .agg(F.sort_array(F.collect_list(F.struct("sheet_idx", "table"))).alias("t"))
        .select("uri", F.col("t.table").alias("tables"))
    )
    return (
        background.join(outcomes, "uri", "left")
        .join(tables, "uri", "left")
        .select(
            "uri",
            stem(uri_file_name(F.col("uri"))).alias("title"),
            workbook_mime(F.col("uri")).alias("mime_type"),
            F.lit(KIND_DATASET).alias("kind"),
            "background",
            F.coalesce(F.col("ok.table_name"), F.array().cast("array<string>")).alias("table_names"),
            F.coalesce(F.col("bad.sheet"), F.array().cast("array<string>")).alias("failed_sheets"),
            F.coalesce("tables", F.array()).alias("tables"),
        )
    )


@F.pandas_udf(StringType())
def python_float_text(values: pd.Series) -> pd.Series:
    """Doubles as Python prints them: shortest round trip, '.0' when whole,
    'nan', 'inf'."""
    return values.map(lambda v: repr(float(v)))


def _number_text(long_value: Column, double_value: Column) -> Column:
    return F.coalesce(long_value.cast("string"), F.when(double_value.isNotNull(), python_float_text(double_value)))


def schema_cards(workbooks: DataFrame) -> DataFrame:
    """Plain-text schema card per workbook (see ``profile_workbooks``)."""
    def column_line(c: Column) -> Column:
        original = c["original_name"]
        shown = F.when(
            original.isNotNull() & (original != "") & (original != c["name"]),
            F.concat(F.lit(' [originally "'), F.replace(original, F.lit("\n"), F.lit(" ")), F.lit('"]')),
        ).otherwise(F.lit(""))
        sample = F.array_join(F.transform(F.slice(c["top_values"], 1, CARD_TOP_VALUES), lambda t: t["value"]), ", ")
        text_part = F.when(sample != "", F.concat(F.lit(" e.g. "), sample)).otherwise(F.lit(""))
        lo = c["min_text"]
        range_part = F.when(lo.isNotNull(), F.concat(F.lit(" range "), lo, F.lit("-"), c["max_text"])).otherwise(F.lit(""))
        tail = F.when(c["top_values"].isNotNull(), text_part).otherwise(range_part)
        return F.concat(F.lit("  - "), c["name"], F.lit(" ("), c["type"], F.lit(")"), shown, tail)

    cols = (
        workbooks.select("uri", F.posexplode("tables").alias("t_pos", "t"))
        .select("uri", "t_pos", "t.table_name", "t.title", "t.row_count", F.posexplode("t.columns").alias("c_pos", "c"))
        .select(
            "uri", "t_pos", "table_name", "title", "row_count", "c_pos",
            F.struct(
                "c.name", "c.original_name", "c.type", "c.top_values",
                _number_text(F.col("c.min_long"), F.col("c.min_double")).alias("min_text"),
                _number_text(F.col("c.max_long"), F.col("c.max_double")).alias("max_text"),
            ).alias("c"),
        )
        .select("uri", "t_pos", "table_name", "title", "row_count", "c_pos", column_line(F.col("c")).alias("line"))
    )
    table_blocks = (
        cols.groupBy("uri", "t_pos", "table_name", "title", "row_count")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("c_pos", "line"))).getField("line"), "\n").alias("lines"))
        .select(
            "uri", "t_pos",
            F.concat(
                F.lit('\nTable "'), "table_name", F.lit('" ('), "title", F.lit("), "),
                F.col("row_count").cast("string"), F.lit(" rows:"),
                F.when(F.col("lines") != "", F.concat(F.lit("\n"), "lines")).otherwise(F.lit("")),
            ).alias("block"),
        )
    )
    per_wb = table_blocks.groupBy("uri").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("t_pos", "block"))).getField("block"), "\n").alias("blocks")
    )
    head = F.concat(
        F.lit("Dataset: "), F.col("title"),
        F.when(F.col("background") != "", F.concat(F.lit("\n"), "background")).otherwise(F.lit("")),
    )
    return workbooks.join(per_wb, "uri", "left").select(
        "uri",
        F.when(F.col("blocks").isNotNull(), F.concat(head, F.lit("\n"), "blocks")).otherwise(head).alias("card"),
    )
