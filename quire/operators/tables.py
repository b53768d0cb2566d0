"""Recovery of typed tables from report-style workbook sheets.

Input is long form: ``sheets (uri, sheet_idx, sheet, error)`` and
``cells (uri, sheet_idx, sheet, row_idx, col_idx, value)`` holding only
non-empty cells.  One plan recovers every sheet of every workbook.

Layout rules
    * A sheet named 'Contents', 'Background Information' or 'Notes' is prose,
      a name of ASCII digits is data, anything else is ignored.
    * The header is the first row holding two or more cells; its width is
      the unbroken run of cells from column 0.  No header, a width below 2,
      or no data row fails the sheet; no later header is tried.
    * Data rows follow the header up to the first row with no cell inside
      the width; cells right of the width never extend the table.
    * Column names are slugs of the headers, numbered on repeats.
    * A column is BIGINT, DOUBLE or VARCHAR by the grammar in
      ``quire.functions.numbers``; VARCHAR text is kept untrimmed.

Scale
    No window ever runs over one sheet's cells: a single sheet may hold a
    third of all cells.  Per-sheet facts come from aggregations (map-side
    combined) and from anti-joins keyed by (sheet, row), which spread a hot
    sheet's rows over all tasks.  Those facts are small, materialised and
    counted; cells meet them through a broadcast when the count is under a
    limit, else through a salted join that splits the hot sheet.  Windows run
    only over header cells (one row per sheet).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import numbers
from quire.functions.text import py_strip
from quire.operators.partitioning import salted_join

# Sheet names whose first column is prose background, matched exactly.
PROSE_SHEETS = ("Contents", "Background Information", "Notes")
CONTENTS_SHEET = "Contents"
DATA_SHEET_PATTERN = r"^[0-9]+\z"
# Contents lines look like 'Worksheet 1 – Title' (hyphen or en dash).
CONTENTS_LINE_PATTERN = r"(?U)^Worksheet\s+([0-9]+)\s*[–-]\s*([^\n]+)"

SHEET_KEY = ["uri", "sheet_idx"]
COLUMN_KEY = ["uri", "sheet_idx", "col_idx"]
CELL_KEY = ["uri", "sheet_idx", "row_idx", "col_idx"]

XLSX_MIME = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
ODS_MIME = "application/vnd.oasis.opendocument.spreadsheet"


def sheet_kind(sheet: Column) -> Column:
    return (
        F.when(sheet.isin(*PROSE_SHEETS), F.lit("prose"))
        .when(sheet.rlike(DATA_SHEET_PATTERN), F.lit("data"))
        .otherwise(F.lit("ignored"))
    )


def table_name(sheet: Column, prefix: str = "sheet_") -> Column:
    return F.concat(F.lit(prefix), sheet)


def classify_sheets(sheets: DataFrame) -> DataFrame:
    """``(uri, sheet_idx, sheet, kind)`` for every named sheet."""
    return sheets.filter(F.col("sheet").isNotNull()).select(
        "uri", "sheet_idx", "sheet", sheet_kind(F.col("sheet")).alias("kind")
    )


def data_sheets(sheets: DataFrame) -> DataFrame:
    return classify_sheets(sheets).filter(F.col("kind") == "data").select("uri", "sheet_idx", "sheet")


def data_cells(cells: DataFrame) -> DataFrame:
    """Cells of data sheets; the kind depends on the sheet name alone, so
    this is a filter, not a join."""
    return cells.filter(F.col("sheet").rlike(DATA_SHEET_PATTERN))


def readable_workbooks(sheets: DataFrame) -> DataFrame:
    """``uri`` of every workbook without an error row."""
    return sheets.groupBy("uri").agg(F.count("error").alias("n_err")).filter("n_err = 0").select("uri")


# ---------------------------------------------------------------- titles --


def sheet_titles(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """``(uri, sheet, title)`` for every data sheet, from the contents page."""
    line = py_strip(F.col("value"))
    entries = (
        cells.filter((F.col("sheet") == CONTENTS_SHEET) & (F.col("col_idx") == 0))
        .select("uri", "row_idx", line.alias("line"))
        .filter(F.col("line").rlike(CONTENTS_LINE_PATTERN))
        .select(
            "uri",
            "row_idx",
            F.regexp_extract("line", CONTENTS_LINE_PATTERN, 1).alias("key"),
            py_strip(F.regexp_extract("line", CONTENTS_LINE_PATTERN, 2)).alias("title"),
        )
        .groupBy("uri", "key")
        .agg(F.max_by("title", "row_idx").alias("title"))
    )
    ds = data_sheets(sheets)
    return ds.join(
        entries, (ds.uri == entries.uri) & (ds.sheet == entries.key), "left"
    ).select(
        ds.uri, ds.sheet_idx, ds.sheet, F.coalesce(entries.title, F.concat(F.lit("Sheet "), ds.sheet)).alias("title")
    )


def workbook_background(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """``(uri, background)`` for every readable workbook: each prose sheet's
    first column under a '## <sheet>' line, in workbook order."""
    blocks = (
        cells.filter(F.col("sheet").isin(*PROSE_SHEETS) & (F.col("col_idx") == 0))
        .groupBy("uri", "sheet_idx", "sheet")
        .agg(F.sort_array(F.collect_list(F.struct("row_idx", "value"))).alias("lines"))
        .select(
            "uri",
            "sheet_idx",
            F.concat(F.lit("## "), "sheet", F.lit("\n"), F.array_join(F.col("lines.value"), "\n")).alias("block"),
        )
        .groupBy("uri")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("sheet_idx", "block"))).getField("block"), "\n\n").alias("background"))
    )
    return readable_workbooks(sheets).join(blocks, "uri", "left").select(
        "uri", F.coalesce("background", F.lit("")).alias("background")
    )


# --------------------------------------------------------------- headers --


def _header_rows(dcells: DataFrame) -> DataFrame:
    """``(uri, sheet_idx, header_row)``: first row with two or more cells."""
    per_row = dcells.groupBy("uri", "sheet_idx", "row_idx").agg(F.count(F.lit(1)).alias("n"))
    return per_row.filter("n >= 2").groupBy("uri", "sheet_idx").agg(F.min("row_idx").alias("header_row"))


def slug(header: Column) -> Column:
    """SQL-safe base name: lower-case, runs outside a-z0-9 to '_', trimmed
    of '_', 'col' when empty, '_' before a leading digit."""
    s = F.regexp_replace(F.lower(py_strip(header)), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    s = F.when(s == "", F.lit("col")).otherwise(s)
    return F.when(s.rlike("^[0-9]"), F.concat(F.lit("_"), s)).otherwise(s)


def name_columns_from(header_cells: DataFrame) -> DataFrame:
    """Header cells within the width -> unique names.

    The k-th repeat of a base becomes '<base>_<k>'; a name that still equals
    an earlier column's gets '__<col_idx>' (slugs never contain '__').
    """
    base = header_cells.withColumn("base", slug(F.col("value")))
    k = F.row_number().over(Window.partitionBy("uri", "sheet_idx", "base").orderBy("col_idx")) - 1
    named = base.withColumn(
        "name1", F.when(k == 0, F.col("base")).otherwise(F.concat_ws("_", "base", k.cast("string")))
    )
    again = F.row_number().over(Window.partitionBy("uri", "sheet_idx", "name1").orderBy("col_idx"))
    return named.withColumn(
        "name",
        F.when(again == 1, F.col("name1")).otherwise(F.concat(F.col("name1"), F.lit("__"), F.col("col_idx").cast("string"))),
    ).select("uri", "sheet_idx", "col_idx", F.col("value").alias("original_name"), "name")


# ------------------------------------------------------------ the plan ---


class Recovery:
    """Table recovery as a staged plan over one pair of inputs.

    Small per-sheet and per-column facts (header row, width, end of data,
    names, types) are derived first and materialised with ``checkpoint()``
    in the session's checkpoint folder, which cuts lineage and gives their
    exact size.  Under ``broadcast_rows`` rows they are broadcast, so the
    cells are filtered, typed and labelled without ever being shuffled;
    above it, the joins are salted so a hot sheet spreads over many tasks.
    """

    def __init__(self, sheets: DataFrame, cells: DataFrame, broadcast_rows: int = 500_000, materialize: bool = True,
                 prefix: str = "sheet_"):
        self.sheets = sheets
        self.cells = cells
        self.broadcast_rows = broadcast_rows
        self.materialize = materialize
        self.prefix = prefix
        self.dcells = data_cells(cells)
        self.data_sheets = data_sheets(sheets)
        self._headers = None
        self._catalog = None
        self._hcells = None

    # -- helpers ---------------------------------------------------------
    def _fix(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialise a small derived table; return it with its row count."""
        if self.materialize:
            df = df.checkpoint(eager=True)
        return df, df.count()

    def _meta_join(self, big: DataFrame, meta: DataFrame, keys: list[str], n_meta: int) -> DataFrame:
        """Join cells or rows to per-sheet or per-column facts."""
        if n_meta <= self.broadcast_rows:
            return big.join(F.broadcast(meta), keys)
        return salted_join(big, meta, keys, spread_by=F.col("row_idx"))

    # -- stage 1: headers and bounds -------------------------------------
    @property
    def headers(self) -> DataFrame:
        """``(uri, sheet_idx, sheet, header_row, width, end_row, n_rows)`` per data sheet.

        ``end_row`` is the first row after the header with no cell inside
        the width (a missing row counts); ``n_rows`` is the count of data
        rows between them.
        """
        if self._headers is None:
            hrows, n_h = self._fix(_header_rows(self.dcells))
            h = hrows.withColumnRenamed("header_row", "row_idx")
            hcells = self._meta_join(self.dcells, h, ["uri", "sheet_idx", "row_idx"], n_h)
            rn = F.row_number().over(Window.partitionBy("uri", "sheet_idx").orderBy("col_idx"))
            self._hcells = hcells.withColumn("in_run", rn == F.col("col_idx") + 1).withColumnRenamed(
                "row_idx", "header_row"
            )
            widths = self._hcells.groupBy("uri", "sheet_idx").agg(F.count_if("in_run").cast("int").alias("width"))
            bounds = hrows.join(widths, SHEET_KEY, "left").withColumn("width", F.coalesce("width", F.lit(0)))
            wide = bounds.filter(F.col("width") >= 2)
            in_width = self._meta_join(self.dcells, wide, SHEET_KEY, n_h).filter(
                (F.col("row_idx") > F.col("header_row")) & (F.col("col_idx") < F.col("width"))
            )
            present = in_width.select("uri", "sheet_idx", "row_idx").distinct()
            nexts = present.select("uri", "sheet_idx", (F.col("row_idx") + 1).alias("next")).unionByName(
                wide.select("uri", "sheet_idx", (F.col("header_row") + 1).alias("next"))
            )
            gaps = nexts.join(
                present.withColumnRenamed("row_idx", "next"), ["uri", "sheet_idx", "next"], "left_anti"
            )
            ends = gaps.groupBy("uri", "sheet_idx").agg(F.min("next").alias("end_row"))
            headers = (
                self.data_sheets.join(bounds, SHEET_KEY, "left")
                .join(ends, SHEET_KEY, "left")
                .select(
                    "uri", "sheet_idx", "sheet", "header_row",
                    F.coalesce("width", F.lit(0)).alias("width"),
                    "end_row",
                    F.coalesce(F.col("end_row") - F.col("header_row") - 1, F.lit(0)).cast("bigint").alias("n_rows"),
                )
            )
            self._headers, self._n_headers = self._fix(headers)
        return self._headers

    @property
    def wide(self) -> DataFrame:
        """Data sheets whose header spans at least two columns."""
        return self.headers.filter(F.col("width") >= 2)

    @property
    def outcomes(self) -> DataFrame:
        """Per data sheet: bounds, ``loaded`` and ``table_name``."""
        loaded = F.col("header_row").isNotNull() & (F.col("width") >= 2) & (F.col("n_rows") > 0)
        return self.headers.withColumn("loaded", loaded).withColumn(
            "table_name", F.when(loaded, table_name(F.col("sheet"), self.prefix))
        )

    @property
    def loaded(self) -> DataFrame:
        """``(uri, sheet_idx, sheet, table_name, n_rows)`` of loaded tables."""
        return self.outcomes.filter("loaded").select("uri", "sheet_idx", "sheet", "table_name", "n_rows")

    # -- stage 2: cells of the tables -------------------------------------
    @property
    def extracted(self) -> DataFrame:
        """Cells of data rows inside the width:
        ``(uri, sheet_idx, row_idx, data_row, col_idx, value)``."""
        bounds = self.wide.select("uri", "sheet_idx", "header_row", "width", "end_row")
        joined = self._meta_join(self.dcells, bounds, SHEET_KEY, self._n_headers)
        return joined.filter(
            (F.col("row_idx") > F.col("header_row"))
            & (F.col("row_idx") < F.col("end_row"))
            & (F.col("col_idx") < F.col("width"))
        ).select(
            "uri", "sheet_idx", "row_idx",
            (F.col("row_idx") - F.col("header_row") - 1).alias("data_row"),
            "col_idx", "value",
        )

    @property
    def columns(self) -> DataFrame:
        """``(uri, sheet_idx, sheet, col_idx, original_name, name)`` of wide sheets."""
        self.headers
        in_run = self._hcells.filter("in_run").join(self.wide.select(*SHEET_KEY, "sheet"), SHEET_KEY)
        return name_columns_from(in_run).join(self.wide.select(*SHEET_KEY, "sheet"), SHEET_KEY)

    @property
    def types(self) -> DataFrame:
        """Column catalog: ``(uri, sheet_idx, sheet, col_idx, name, original_name, type, n_values)``."""
        if self._catalog is None:
            v = F.col("value")
            stats = self.extracted.groupBy(*COLUMN_KEY).agg(
                F.count(F.lit(1)).alias("n_values"),
                F.bool_and(numbers.is_long(v)).alias("all_long"),
                F.bool_and(numbers.is_long(v) | numbers.is_double(v)).alias("all_double"),
            )
            typed = self.columns.join(stats, COLUMN_KEY, "left").select(
                "uri", "sheet_idx", "sheet", "col_idx", "name", "original_name",
                F.when(F.coalesce("n_values", F.lit(0)) == 0, F.lit("VARCHAR"))
                .when(F.col("all_long"), F.lit("BIGINT"))
                .when(F.col("all_double"), F.lit("DOUBLE"))
                .otherwise(F.lit("VARCHAR"))
                .alias("type"),
                F.coalesce("n_values", F.lit(0)).alias("n_values"),
            )
            self._catalog, self._n_catalog = self._fix(typed)
        return self._catalog

    @property
    def typed_cells(self) -> DataFrame:
        """Data cells with ``v_long``, ``v_double``, ``v_string`` by column type."""
        meta = self.types.select(*COLUMN_KEY, "type")
        joined = self._meta_join(self.extracted, meta, COLUMN_KEY, self._n_catalog)
        v = F.col("value")
        return joined.select(
            "uri", "sheet_idx", "row_idx", "data_row", "col_idx",
            F.when(F.col("type") == "BIGINT", numbers.parse_long(v)).alias("v_long"),
            F.when(F.col("type") == "DOUBLE", numbers.parse_double(v)).alias("v_double"),
            F.when(F.col("type") == "VARCHAR", v).alias("v_string"),
        )

    @property
    def loaded_columns(self) -> DataFrame:
        """Column catalog of loaded tables, with ``table_name`` and ``n_rows``."""
        return self.types.join(self.loaded.select(*SHEET_KEY, "table_name", "n_rows"), SHEET_KEY)

    def data_rows(self) -> DataFrame:
        """``(uri, sheet_idx, row_idx, data_row, table_name)`` of every data row of a loaded table.

        Derived from the rows that hold cells inside the width (distributed),
        never by generating a sheet's row range in one task.
        """
        rows = self.extracted.select("uri", "sheet_idx", "row_idx", "data_row").distinct()
        return self._meta_join(rows, self.loaded.select(*SHEET_KEY, "table_name"), SHEET_KEY, self._n_headers)

    def grid(self, columns: DataFrame, values: DataFrame) -> DataFrame:
        """Every cell of every loaded table, empty cells included.

        ``columns`` describes each column, ``values`` each non-empty cell.
        Each data row meets its sheet's short column list and is exploded;
        values then join by cell key, which spreads evenly.
        """
        facts = [c for c in columns.columns if c not in SHEET_KEY]
        cols = columns.groupBy(*SHEET_KEY).agg(F.collect_list(F.struct(*facts)).alias("cols"))
        rows = self.data_rows()
        # The lists hold one entry per column, so it is the columns that must be few.
        self.types
        cells = self._meta_join(rows, cols, SHEET_KEY, self._n_catalog).select(
            "uri", "sheet_idx", "row_idx", F.col("data_row").alias("row"), "table_name", F.explode("cols").alias("c")
        ).select("uri", "sheet_idx", "row_idx", "row", "table_name", "c.*")
        return cells.join(values, CELL_KEY, "left")

    def recovered(self) -> DataFrame:
        """Every cell of every loaded table with its column's name and type."""
        columns = self.loaded_columns.select(*COLUMN_KEY, "name", "original_name", "type")
        return self.grid(columns, self.typed_cells.drop("data_row")).select(
            "uri", "table_name", "row", "col_idx", "name", "original_name", "type", "v_long", "v_double", "v_string",
        )


def table_lineage(rec: Recovery, titles: DataFrame) -> DataFrame:
    """``(uri, table_name, sheet_idx, sheet, title, header_row, first_row,
    last_row, n_rows, n_columns)`` per loaded table; rows are sheet rows.

    Both sides hold one row per sheet, so the join spreads evenly.
    """
    return rec.outcomes.filter("loaded").join(titles.select(*SHEET_KEY, "title"), SHEET_KEY, "left").select(
        "uri", "table_name", "sheet_idx", "sheet", "title", "header_row",
        (F.col("header_row") + 1).alias("first_row"), (F.col("end_row") - 1).alias("last_row"),
        "n_rows", F.col("width").alias("n_columns"),
    )


def failure_cause(header_row: Column, width: Column) -> Column:
    return (
        F.when(header_row.isNull(), F.lit("no_header"))
        .when(width < 2, F.lit("narrow"))
        .otherwise(F.lit("no_data"))
    )


def sheet_grid_stats(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Grid size of every named sheet: cells, distinct rows, extremes."""
    stats = cells.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_distinct("row_idx").alias("n_rows"),
        F.max("row_idx").alias("max_row"),
        F.max("col_idx").alias("max_col"),
    )
    return (
        sheets.filter(F.col("sheet").isNotNull())
        .select("uri", "sheet_idx", "sheet")
        .join(stats, SHEET_KEY, "left")
        .select(
            "uri", "sheet_idx", "sheet",
            F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            "max_row", "max_col",
            F.col("n_cells").isNull().alias("empty"),
        )
    )


def workbook_mime(uri: Column) -> Column:
    ext = F.lower(F.regexp_extract(uri, r"\.([^./]*)$", 1))
    return F.when(ext == "xlsx", F.lit(XLSX_MIME)).when(ext == "ods", F.lit(ODS_MIME))


NO_TABLES_DETAIL = "No numbered data sheets could be parsed into tables."


def grade_workbooks(sheets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Status of every workbook in ``sheets`` from its data sheet outcomes.

    Unreadable: failed / xlsx_ingestion_error with the decoder's error.  No
    table loaded: needs_intervention / no_data_tables_found.  Some data sheet
    failed: needs_intervention / some_sheets_failed.  Otherwise ok.
    ``failed_sheets`` lists failed data sheets in workbook order (null when
    the workbook is unreadable).
    """
    errors = sheets.groupBy("uri").agg(F.max("error").alias("error"))
    per_wb = outcomes.groupBy("uri").agg(
        F.count_if("loaded").alias("n_loaded"),
        F.sort_array(F.collect_list(F.when(F.col("loaded"), F.struct("sheet_idx", "table_name")))).getField("table_name").alias("tables"),
        F.sort_array(F.collect_list(F.when(~F.col("loaded"), F.struct("sheet_idx", "sheet")))).getField("sheet").alias("failed"),
        F.sum(F.when(F.col("loaded"), F.col("n_rows")).otherwise(F.lit(0))).alias("n_rows"),
    )
    j = errors.join(per_wb, "uri", "left")
    unreadable = F.col("error").isNotNull()
    n_loaded = F.coalesce("n_loaded", F.lit(0))
    failed = F.coalesce("failed", F.array().cast("array<string>"))
    n_failed = F.size(failed)
    reason = (
        F.when(unreadable, F.lit("xlsx_ingestion_error"))
        .when(n_loaded == 0, F.lit("no_data_tables_found"))
        .when(n_failed > 0, F.lit("some_sheets_failed"))
    )
    return j.select(
        "uri",
        F.when(unreadable, F.lit("failed")).when(reason.isNotNull(), F.lit("needs_intervention")).otherwise(F.lit("ok")).alias("status"),
        reason.alias("reason"),
        F.when(unreadable, F.col("error"))
        .when(n_loaded == 0, F.lit(NO_TABLES_DETAIL))
        .when(n_failed > 0, F.format_string("%d sheet(s) could not be parsed into tables.", n_failed))
        .alias("detail"),
        F.when(unreadable, F.lit(None).cast("array<string>")).otherwise(failed).alias("failed_sheets"),
        F.when(unreadable, F.array().cast("array<string>")).otherwise(F.coalesce("tables", F.array().cast("array<string>"))).alias("tables"),
        F.when(unreadable, F.lit(0)).otherwise(F.coalesce("n_rows", F.lit(0))).cast("bigint").alias("n_rows"),
    )
