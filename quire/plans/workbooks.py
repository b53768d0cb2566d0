"""Jobs over the decoded workbook archive (``workbook_sheets``, ``sheet_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import profile, search, tables
from quire.operators.partitioning import salted_join
from quire.operators.tables import SHEET_KEY, Recovery
from quire.sources.tables import read_table

# Reference SQL (DuckDB) for the jobs whose result plain SQL can state.
SHEET_KINDS_SQL = """
SELECT DISTINCT uri, sheet_idx, sheet,
       CASE WHEN sheet IN ('Contents', 'Background Information', 'Notes') THEN 'prose'
            WHEN regexp_full_match(sheet, '[0-9]+') THEN 'data'
            ELSE 'ignored' END AS kind
FROM workbook_sheets WHERE sheet IS NOT NULL
"""

SHEET_GRID_SQL = """
WITH s AS (SELECT DISTINCT uri, sheet_idx, sheet FROM workbook_sheets WHERE sheet IS NOT NULL),
     c AS (SELECT uri, sheet_idx, count(*) AS n_cells, count(DISTINCT row_idx) AS n_rows,
                  max(row_idx) AS max_row, max(col_idx) AS max_col
           FROM sheet_cells GROUP BY uri, sheet_idx)
SELECT s.uri, s.sheet_idx, s.sheet, coalesce(c.n_cells, 0)::BIGINT AS n_cells,
       coalesce(c.n_rows, 0)::BIGINT AS n_rows, c.max_row, c.max_col, c.n_cells IS NULL AS empty
FROM s LEFT JOIN c USING (uri, sheet_idx)
"""


# The steps of table recovery, as SQL.  Data sheets; the header row (first
# row with two or more cells) and its width (cells present from column 0);
# the end of data (first row after the header without a cell inside the
# width, a missing row counting).
_BOUNDS = """
ds AS (SELECT DISTINCT uri, sheet_idx, sheet FROM workbook_sheets WHERE regexp_full_match(sheet, '[0-9]+')),
dc AS (SELECT c.uri, c.sheet_idx, c.row_idx, c.col_idx, c.value
       FROM sheet_cells c JOIN ds USING (uri, sheet_idx)),
hdr AS (SELECT uri, sheet_idx, min(row_idx) AS header_row
        FROM (SELECT uri, sheet_idx, row_idx FROM dc GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL),
hc AS (SELECT dc.uri, dc.sheet_idx, dc.col_idx,
              row_number() OVER (PARTITION BY dc.uri, dc.sheet_idx ORDER BY dc.col_idx) AS rn
       FROM dc JOIN hdr ON dc.uri = hdr.uri AND dc.sheet_idx = hdr.sheet_idx AND dc.row_idx = hdr.header_row),
wid AS (SELECT uri, sheet_idx, count(*) FILTER (WHERE col_idx = rn - 1) AS width FROM hc GROUP BY ALL),
bounds AS (SELECT ds.uri, ds.sheet_idx, ds.sheet, hdr.header_row, coalesce(wid.width, 0)::INT AS width
           FROM ds LEFT JOIN hdr USING (uri, sheet_idx) LEFT JOIN wid USING (uri, sheet_idx)),
inw AS (SELECT dc.uri, dc.sheet_idx, dc.row_idx, dc.col_idx, dc.value, b.header_row
        FROM dc JOIN bounds b USING (uri, sheet_idx)
        WHERE b.width >= 2 AND dc.row_idx > b.header_row AND dc.col_idx < b.width),
present AS (SELECT DISTINCT uri, sheet_idx, row_idx FROM inw),
nexts AS (SELECT uri, sheet_idx, row_idx + 1 AS nxt FROM present
          UNION SELECT uri, sheet_idx, header_row + 1 FROM bounds WHERE width >= 2),
ends AS (SELECT n.uri, n.sheet_idx, min(n.nxt) AS end_row
         FROM nexts n ANTI JOIN present p ON n.uri = p.uri AND n.sheet_idx = p.sheet_idx AND n.nxt = p.row_idx
         GROUP BY ALL),
outcome AS (SELECT b.*, e.end_row,
                   coalesce(b.header_row IS NOT NULL AND b.width >= 2 AND e.end_row > b.header_row + 1, false) AS loaded
            FROM bounds b LEFT JOIN ends e USING (uri, sheet_idx)),
cells AS (SELECT i.uri, i.sheet_idx, i.row_idx - i.header_row - 1 AS data_row, i.col_idx, i.value
          FROM inw i JOIN ends e USING (uri, sheet_idx) WHERE i.row_idx < e.end_row)"""

HEADERS_SQL = "WITH " + _BOUNDS + """
SELECT uri, sheet, header_row, width FROM bounds
"""

DATA_ROWS_SQL = "WITH " + _BOUNDS + """
SELECT c.uri, ds.sheet, c.data_row, c.col_idx, c.value FROM cells c JOIN ds USING (uri, sheet_idx)
"""

SHEET_OUTCOMES_SQL = "WITH " + _BOUNDS + """
SELECT uri, sheet_idx, sheet, loaded, CASE WHEN loaded THEN 'sheet_' || sheet END AS table_name FROM outcome
"""

FAILED_SHEETS_SQL = "WITH " + _BOUNDS + """
SELECT uri, sheet_idx, sheet,
       CASE WHEN header_row IS NULL THEN 'no_header' WHEN width < 2 THEN 'narrow' ELSE 'no_data' END AS cause,
       header_row, width
FROM outcome WHERE NOT loaded
"""

# Whitespace as Python's str.strip() sees it, and the number grammar.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DIGITS = "[0-9](?:_?[0-9])*"
_DOUBLE = (
    f"(?i)[+-]?(?:(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:e[+-]?{_DIGITS})?|nan|inf|infinity)"
)

TYPE_CENSUS_SQL = "WITH " + _BOUNDS + f""",
cols AS (SELECT h.uri, h.sheet_idx, h.col_idx FROM hc h JOIN outcome o USING (uri, sheet_idx)
         WHERE o.loaded AND h.col_idx < o.width),
vals AS (SELECT uri, sheet_idx, col_idx, regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g') AS v FROM cells),
stats AS (SELECT uri, sheet_idx, col_idx, count(*) AS n,
                 bool_and(regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) AS all_long,
                 bool_and(regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
                          OR regexp_full_match(v, '{_DOUBLE}')) AS all_double
          FROM vals GROUP BY ALL),
typed AS (SELECT c.uri, c.sheet_idx,
                 CASE WHEN coalesce(s.n, 0) = 0 THEN 'VARCHAR' WHEN s.all_long THEN 'BIGINT'
                      WHEN s.all_double THEN 'DOUBLE' ELSE 'VARCHAR' END AS type,
                 coalesce(s.n, 0) = 0 AS empty
          FROM cols c LEFT JOIN stats s USING (uri, sheet_idx, col_idx))
SELECT type, count(*)::BIGINT AS n_columns, count(DISTINCT (uri, sheet_idx))::BIGINT AS n_tables,
       count(*) FILTER (WHERE empty)::BIGINT AS all_empty
FROM typed GROUP BY type
"""

# Contents-page entries "Worksheet <n> - <title>": the last entry per sheet wins.
_TITLE_ENTRIES = f"""
contents AS (SELECT c.uri, c.row_idx, regexp_replace(c.value, '^{_WS}+|{_WS}+$', '', 'g') AS v
             FROM sheet_cells c JOIN (SELECT DISTINCT uri, sheet_idx FROM workbook_sheets WHERE sheet = 'Contents') s
               USING (uri, sheet_idx)
             WHERE c.col_idx = 0),
m AS (SELECT uri, row_idx,
             regexp_extract(v, '^Worksheet{_WS}+([0-9]+){_WS}*[–-]{_WS}*([^\n]+)', 1) AS k,
             regexp_replace(regexp_extract(v, '^Worksheet{_WS}+([0-9]+){_WS}*[–-]{_WS}*([^\n]+)', 2),
                            '^{_WS}+|{_WS}+$', '', 'g') AS title
      FROM contents WHERE regexp_matches(v, '^Worksheet{_WS}+([0-9]+){_WS}*[–-]{_WS}*([^\n]+)')),
best AS (SELECT uri, k, arg_max(title, row_idx) AS title FROM m GROUP BY ALL)"""

SHEET_TITLES_SQL = """
WITH ds AS (SELECT DISTINCT uri, sheet_idx, sheet FROM workbook_sheets WHERE regexp_full_match(sheet, '[0-9]+')),
""" + _TITLE_ENTRIES + """
SELECT ds.uri, ds.sheet, coalesce(b.title, 'Sheet ' || ds.sheet) AS title
FROM ds LEFT JOIN best b ON b.uri = ds.uri AND b.k = ds.sheet
"""

BACKGROUND_SQL = """
WITH ok AS (SELECT DISTINCT uri FROM workbook_sheets EXCEPT SELECT uri FROM workbook_sheets WHERE error IS NOT NULL),
prose AS (SELECT DISTINCT uri, sheet_idx, sheet FROM workbook_sheets
          WHERE sheet IN ('Contents', 'Background Information', 'Notes')),
blocks AS (SELECT p.uri, p.sheet_idx,
                  '## ' || p.sheet || chr(10) || string_agg(c.value, chr(10) ORDER BY c.row_idx) AS block
           FROM prose p JOIN sheet_cells c USING (uri, sheet_idx) WHERE c.col_idx = 0
           GROUP BY p.uri, p.sheet_idx, p.sheet)
SELECT ok.uri, coalesce((SELECT string_agg(b.block, chr(10) || chr(10) ORDER BY b.sheet_idx)
                         FROM blocks b WHERE b.uri = ok.uri), '') AS background
FROM ok
"""

# Column names, types and typed values of loaded tables, as SQL: names are
# slugs of the header cells (repeats numbered, remaining clashes suffixed with
# the column index); types follow the number grammar over stripped values.
RECOVERED_COLUMNS_SQL = _BOUNDS + f""",
named0 AS (
  SELECT h.uri, h.sheet_idx, h.col_idx, c.value AS original_name,
         trim(regexp_replace(lower(regexp_replace(c.value, '^{_WS}+|{_WS}+$', '', 'g')), '[^a-z0-9]+', '_', 'g'), '_')
           AS slug0
  FROM hc h JOIN bounds b USING (uri, sheet_idx)
       JOIN dc c ON c.uri = h.uri AND c.sheet_idx = h.sheet_idx AND c.row_idx = b.header_row AND c.col_idx = h.col_idx
  WHERE b.width >= 2 AND h.col_idx < b.width),
named1 AS (
  SELECT *, CASE WHEN slug0 = '' THEN 'col' WHEN regexp_matches(slug0, '^[0-9]') THEN '_' || slug0 ELSE slug0 END AS base
  FROM named0),
named2 AS (
  SELECT *, row_number() OVER (PARTITION BY uri, sheet_idx, base ORDER BY col_idx) - 1 AS k FROM named1),
named3 AS (
  SELECT *, CASE WHEN k = 0 THEN base ELSE base || '_' || k END AS name1 FROM named2),
named AS (
  SELECT n.uri, n.sheet_idx, n.col_idx, n.original_name,
         CASE WHEN EXISTS (SELECT 1 FROM named3 e WHERE e.uri = n.uri AND e.sheet_idx = n.sheet_idx
                           AND e.col_idx < n.col_idx AND e.name1 = n.name1)
              THEN n.name1 || '__' || n.col_idx ELSE n.name1 END AS name
  FROM named3 n),
vals AS (SELECT uri, sheet_idx, data_row, col_idx, value, regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g') AS v
         FROM cells),
stats AS (SELECT uri, sheet_idx, col_idx, count(*) AS n,
                 bool_and(regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) AS all_long,
                 bool_and(regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
                          OR regexp_full_match(v, '{_DOUBLE}')) AS all_double
          FROM vals GROUP BY ALL),
typed AS (SELECT n.*, CASE WHEN coalesce(s.n, 0) = 0 THEN 'VARCHAR' WHEN s.all_long THEN 'BIGINT'
                           WHEN s.all_double THEN 'DOUBLE' ELSE 'VARCHAR' END AS type, coalesce(s.n, 0) AS n_values
          FROM named n LEFT JOIN stats s USING (uri, sheet_idx, col_idx)),
cast_vals AS (
  SELECT v.uri, v.sheet_idx, v.data_row, v.col_idx, t.type,
         CASE WHEN t.type = 'BIGINT' THEN try_cast(v.v AS BIGINT) END AS v_long,
         CASE WHEN t.type = 'DOUBLE' THEN
           CASE WHEN lower(regexp_replace(v.v, '^[+-]', '')) = 'nan' THEN 'NaN'::DOUBLE
                WHEN lower(regexp_replace(v.v, '^[+-]', '')) IN ('inf', 'infinity')
                  THEN CASE WHEN v.v LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
                ELSE try_cast(replace(v.v, '_', '') AS DOUBLE) END END AS v_double,
         CASE WHEN t.type = 'VARCHAR' THEN v.value END AS v_string
  FROM vals v JOIN typed t USING (uri, sheet_idx, col_idx)),
tbl AS (SELECT uri, sheet_idx, sheet, 'sheet_' || sheet AS table_name, end_row - header_row - 1 AS n_rows
        FROM outcome WHERE loaded)"""

COLUMN_NAMES_SQL = "WITH " + RECOVERED_COLUMNS_SQL + """
SELECT n.uri, ds.sheet, n.col_idx, n.original_name, n.name FROM named n JOIN ds USING (uri, sheet_idx)
"""

COLUMN_TYPES_SQL = "WITH " + RECOVERED_COLUMNS_SQL + """
SELECT t.uri, ds.sheet, t.col_idx, t.name, t.type FROM typed t JOIN ds USING (uri, sheet_idx)
"""

CAST_CELLS_SQL = "WITH " + RECOVERED_COLUMNS_SQL + """
SELECT c.uri, ds.sheet, c.data_row, c.col_idx, c.v_long, c.v_double, c.v_string
FROM cast_vals c JOIN ds USING (uri, sheet_idx)
"""

NUMERIC_PROFILE_SQL = "WITH " + RECOVERED_COLUMNS_SQL + """
SELECT t.uri, b.table_name, t.name, t.type, (b.n_rows - count(c.col_idx))::BIGINT AS null_count,
       min(c.v_long) AS min_long, max(c.v_long) AS max_long,
       min(c.v_double) AS min_double, max(c.v_double) AS max_double,
       CASE WHEN t.type = 'BIGINT' THEN avg(c.v_long::DOUBLE) ELSE avg(c.v_double) END AS avg
FROM typed t JOIN tbl b USING (uri, sheet_idx)
     LEFT JOIN cast_vals c ON c.uri = t.uri AND c.sheet_idx = t.sheet_idx AND c.col_idx = t.col_idx
WHERE t.type IN ('BIGINT', 'DOUBLE')
GROUP BY t.uri, t.sheet_idx, t.col_idx, b.table_name, t.name, t.type, b.n_rows
"""

TEXT_PROFILE_SQL = "WITH " + RECOVERED_COLUMNS_SQL + """
SELECT t.uri, b.table_name, t.name, (b.n_rows - count(c.v_string))::BIGINT AS null_count,
       count(DISTINCT c.v_string)::BIGINT AS distinct_count
FROM typed t JOIN tbl b USING (uri, sheet_idx)
     LEFT JOIN cast_vals c ON c.uri = t.uri AND c.sheet_idx = t.sheet_idx AND c.col_idx = t.col_idx
WHERE t.type = 'VARCHAR'
GROUP BY t.uri, t.sheet_idx, t.col_idx, b.table_name, t.name, b.n_rows
"""

TOP_VALUES_SQL = "WITH " + RECOVERED_COLUMNS_SQL + """,
counted AS (
  SELECT t.uri, b.table_name, t.name, c.v_string AS value, count(*)::BIGINT AS count
  FROM typed t JOIN tbl b USING (uri, sheet_idx)
       JOIN cast_vals c ON c.uri = t.uri AND c.sheet_idx = t.sheet_idx AND c.col_idx = t.col_idx
  WHERE t.type = 'VARCHAR'
  GROUP BY t.uri, t.sheet_idx, t.col_idx, b.table_name, t.name, c.v_string),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uri, table_name, name ORDER BY count DESC, value) AS rank FROM counted)
SELECT uri, table_name, name, rank::INT AS rank, value, count FROM ranked WHERE rank <= 5
"""

TABLE_LINEAGE_SQL = "WITH " + _BOUNDS + "," + _TITLE_ENTRIES + """
SELECT o.uri, 'sheet_' || o.sheet AS table_name, o.sheet_idx, o.sheet, coalesce(b.title, 'Sheet ' || o.sheet) AS title,
       o.header_row, o.header_row + 1 AS first_row, o.end_row - 1 AS last_row,
       (o.end_row - o.header_row - 1)::BIGINT AS n_rows, o.width AS n_columns
FROM outcome o LEFT JOIN best b ON b.uri = o.uri AND b.k = o.sheet
WHERE o.loaded
"""

def load(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The sheet list (deduplicated: a replayed listing repeats rows) and the cells."""
    sheets = read_table(spark, root, "workbook_sheets").dropDuplicates(["uri", "sheet_idx", "sheet", "error"])
    cells = read_table(spark, root, "sheet_cells")
    return sheets, cells


def recovery(spark: SparkSession, root: str) -> Recovery:
    return Recovery(*load(spark, root))


def classify_sheets(spark: SparkSession, root: str) -> DataFrame:
    sheets, _ = load(spark, root)
    return tables.classify_sheets(sheets)


def sheet_titles(spark: SparkSession, root: str) -> DataFrame:
    sheets, cells = load(spark, root)
    return tables.sheet_titles(sheets, cells).select("uri", "sheet", "title")


def workbook_background(spark: SparkSession, root: str) -> DataFrame:
    return tables.workbook_background(*load(spark, root))


def detect_headers(spark: SparkSession, root: str) -> DataFrame:
    return recovery(spark, root).headers.select("uri", "sheet", "header_row", "width")


def name_columns(spark: SparkSession, root: str) -> DataFrame:
    return recovery(spark, root).columns.select("uri", "sheet", "col_idx", "original_name", "name")


def extract_data_rows(spark: SparkSession, root: str) -> DataFrame:
    rec = recovery(spark, root)
    return rec.extracted.join(rec.wide.select(*SHEET_KEY, "sheet"), SHEET_KEY).select(
        "uri", "sheet", "data_row", "col_idx", "value"
    )


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    return recovery(spark, root).types.select("uri", "sheet", "col_idx", "name", "type")


def cast_cells(spark: SparkSession, root: str) -> DataFrame:
    rec = recovery(spark, root)
    return rec.typed_cells.join(rec.wide.select(*SHEET_KEY, "sheet"), SHEET_KEY).select(
        "uri", "sheet", "data_row", "col_idx", "v_long", "v_double", "v_string"
    )


def sheet_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return recovery(spark, root).outcomes.select("uri", "sheet_idx", "sheet", "loaded", "table_name")


def failed_sheet_report(spark: SparkSession, root: str) -> DataFrame:
    return (
        recovery(spark, root)
        .outcomes.filter(~F.col("loaded"))
        .select(
            "uri", "sheet_idx", "sheet",
            tables.failure_cause(F.col("header_row"), F.col("width")).alias("cause"),
            "header_row", "width",
        )
    )


def recover_workbook_tables(spark: SparkSession, root: str) -> DataFrame:
    return recovery(spark, root).recovered()


def sheet_grid_stats(spark: SparkSession, root: str) -> DataFrame:
    return tables.sheet_grid_stats(*load(spark, root))


def column_type_census(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_type_census(recovery(spark, root))


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_numeric(recovery(spark, root))


def profile_text(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_text(recovery(spark, root))


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_values(recovery(spark, root))


def distinct_values_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_values_approx(recovery(spark, root))


def top_values_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_values_approx(recovery(spark, root))


def workbook_records(rec: Recovery) -> DataFrame:
    """Full metadata record per readable workbook, with table profiles."""
    background = tables.workbook_background(rec.sheets, rec.cells)
    titles = tables.sheet_titles(rec.sheets, rec.cells)
    return profile.profile_workbooks(rec, background, titles)


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded table: name, title, row count and its column
    profiles in column order (null count, extremes and mean for numbers,
    distinct count and top values for text)."""
    rec = recovery(spark, root)
    titles = tables.sheet_titles(rec.sheets, rec.cells)
    return profile.profile_tables(rec, titles).select(
        "uri", "table.table_name", "table.title", "table.row_count", "table.columns"
    )


def table_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Where each loaded table came from: workbook, sheet, title, header row
    and the first and last sheet rows of its data."""
    rec = recovery(spark, root)
    return tables.table_lineage(rec, tables.sheet_titles(rec.sheets, rec.cells))


def profile_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return workbook_records(recovery(spark, root)).select(
        "uri", "title", "mime_type", "kind", "background", "table_names", "failed_sheets"
    )


def schema_cards(spark: SparkSession, root: str) -> DataFrame:
    return profile.schema_cards(workbook_records(recovery(spark, root)))


def choose_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The workbook whose schema card answers each question best, with that card.

    Cards are ranked like chunks in full-text search; questions that share no
    word with any card have no row.
    """
    cards = schema_cards(spark, root).checkpoint()
    texts = cards.select("uri", F.lit(0).alias("index"), F.col("card").alias("text"))
    best = search.search(read_table(spark, root, "questions"), texts, best=1)
    # Many questions may choose one workbook.
    return salted_join(best, cards, ["uri"], spread_by=F.col("question_id")).select("question_id", "uri", "score", "card")
