"""Table recovery from report-style sheets, on a hand-built workbook."""

from __future__ import annotations

from quire.operators import profile as P
from quire.operators import tables as X
from quire.sources.tables import SCHEMAS

WB = "file:///srv/archive/report.xlsx"
BAD = "file:///srv/archive/broken.xlsx"


def sheets_df(spark):
    rows = [
        (WB, 0, "Contents", None),
        (WB, 1, "1", None),
        (WB, 2, "2", None),
        (WB, 3, "Notes ", None),
        (WB, 4, "3a", None),
        (WB, 5, "01", None),
        (WB, 6, "Background Information", None),
        (BAD, None, None, "File is not a zip file"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["workbook_sheets"])


def cells_df(spark):
    c = []

    def put(sheet_idx, sheet, row, col, value):
        c.append((WB, sheet_idx, sheet, row, col, value))

    put(0, "Contents", 0, 0, "Worksheet 1 – Prices by year")
    put(0, "Contents", 1, 0, "Worksheet 2 - Only a title")
    put(6, "Background Information", 0, 0, "Collected in 2023.")
    put(6, "Background Information", 1, 0, "Revised.")
    # Sheet 1: title row, blank row, header at row 2, three data rows, blank, footnote.
    put(1, "1", 0, 0, "Prices by year")
    for col, h in enumerate(["Year", "Price (£)", "Price (£)", "Note"]):
        put(1, "1", 2, col, h)
    data = [("2021", "1.5", "10", "first"), ("2022", "2", "11", None), ("2023", "nan", "12", "third")]
    for i, row in enumerate(data):
        for col, v in enumerate(row):
            if v is not None:
                put(1, "1", 3 + i, col, v)
    put(1, "1", 7, 0, "Source: made up for this test")
    # Sheet 2: only a title, no header row wide enough.
    put(2, "2", 0, 0, "Only a title")
    # Sheet 01: header and one row.
    put(5, "01", 0, 0, "a")
    put(5, "01", 0, 1, "b")
    put(5, "01", 1, 0, "x")
    put(5, "01", 1, 1, "-3")
    return spark.createDataFrame(c, SCHEMAS["sheet_cells"])


def recovery(spark):
    return X.Recovery(sheets_df(spark), cells_df(spark))


def test_sheet_kinds(spark):
    kinds = {r.sheet: r.kind for r in X.classify_sheets(sheets_df(spark)).collect()}
    assert kinds == {
        "Contents": "prose", "1": "data", "2": "data", "Notes ": "ignored", "3a": "ignored", "01": "data",
        "Background Information": "prose",
    }


def test_headers_bounds_and_outcomes(spark):
    out = {r.sheet: r for r in recovery(spark).outcomes.collect()}
    assert (out["1"].header_row, out["1"].width, out["1"].n_rows, out["1"].loaded) == (2, 4, 3, True)
    assert out["2"].loaded is False
    assert (out["01"].header_row, out["01"].width, out["01"].n_rows) == (0, 2, 1)


def test_column_names_are_unique_and_types_inferred(spark):
    cols = {(r.sheet, r.col_idx): (r.name, r.type) for r in recovery(spark).types.collect()}
    names = [cols[("1", i)][0] for i in range(4)]
    assert len(set(names)) == 4
    assert [cols[("1", i)][1] for i in range(4)] == ["BIGINT", "DOUBLE", "BIGINT", "VARCHAR"]
    assert cols[("01", 1)][1] == "BIGINT"


def test_recovered_cells_keep_empty_cells_and_typed_values(spark):
    rows = recovery(spark).recovered().filter("table_name = 'sheet_1'").collect()
    assert len(rows) == 3 * 4
    by_cell = {(r.row, r.col_idx): r for r in rows}
    assert by_cell[(1, 3)].v_string is None  # the missing note is an empty cell
    assert by_cell[(0, 1)].v_double == 1.5
    assert by_cell[(2, 0)].v_long == 2023


def test_titles_and_background(spark):
    titles = {r.sheet: r.title for r in X.sheet_titles(sheets_df(spark), cells_df(spark)).collect()}
    assert titles["1"] == "Prices by year"
    assert titles["01"] == "Prices by year" or titles["01"].startswith("Sheet")
    bg = X.workbook_background(sheets_df(spark), cells_df(spark)).collect()
    assert len(bg) == 1 and "Collected in 2023." in bg[0].background


def test_profiles_count_nulls_and_distincts(spark):
    rec = recovery(spark)
    text = {r.name: r for r in P.profile_text(rec).collect() if r.table_name == "sheet_1"}
    [note] = [r for r in text.values()]
    assert (note.null_count, note.distinct_count) == (1, 2)
    top = [r for r in P.top_values(rec).collect() if r.table_name == "sheet_1"]
    assert sorted(r.value for r in top) == ["first", "third"]


FLEET = "file:///srv/archive/fleet.xlsx"


def fleet(spark):
    """The worked fleet workbook: a contents line and one data sheet (made up)."""
    sheets = spark.createDataFrame([(FLEET, 0, "Contents", None), (FLEET, 1, "1", None)], SCHEMAS["workbook_sheets"])
    cells = [(FLEET, 0, "Contents", 0, 0, "Worksheet 1 – Vessels")]
    grid = [["Type", "2024", "Cost (£m)"], ["Ferry", "11", "1.5"], ["Tug", "2", "3"], ["Ferry", None, "1.5"]]
    for r, row in enumerate(grid):
        for c, v in enumerate(row):
            if v is not None:
                cells.append((FLEET, 1, "1", r, c, v))
    return X.Recovery(sheets, spark.createDataFrame(cells, SCHEMAS["sheet_cells"]))


def test_fleet_schema_card_and_profile(spark):
    from quire.plans.workbooks import workbook_records

    rec = fleet(spark)
    records = workbook_records(rec)
    [card] = P.schema_cards(records).collect()
    assert card.card == "\n".join([
        "Dataset: fleet",
        "## Contents",
        "Worksheet 1 – Vessels",
        "",
        'Table "sheet_1" (Vessels), 3 rows:',
        '  - type (VARCHAR) [originally "Type"] e.g. Ferry, Tug',
        '  - _2024 (BIGINT) [originally "2024"] range 2-11',
        '  - cost_m (DOUBLE) [originally "Cost (£m)"] range 1.5-3.0',
    ])
    [wb] = records.collect()
    assert (wb.title, wb.kind, wb.table_names, wb.failed_sheets) == ("fleet", "queryable_dataset", ["sheet_1"], [])
    numeric = {r.name: r for r in P.profile_numeric(rec).collect()}
    year = numeric["_2024"]
    assert (year.null_count, year.min_long, year.max_long, year.avg) == (1, 2, 11, 6.5)


def test_fleet_table_profile(spark):
    rec = fleet(spark)
    titles = X.sheet_titles(rec.sheets, rec.cells)
    [row] = P.profile_tables(rec, titles).collect()
    table = row.table
    assert (table.table_name, table.title, table.row_count) == ("sheet_1", "Vessels", 3)
    assert [c.name for c in table.columns] == ["type", "_2024", "cost_m"]
    kind = table.columns[0]
    assert (kind.distinct_count, [(t.value, t["count"]) for t in kind.top_values]) == (2, [("Ferry", 2), ("Tug", 1)])
