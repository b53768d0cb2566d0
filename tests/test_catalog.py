"""Published tables, read back through the catalog (the workbooks are made up)."""

from quire.plans import ingest
from quire.sources.outputs import Outputs

URI = "file:///archive/Fleet%20Report%20'24.xlsx"
HEADERS = ["Year", "Cost (£)\nnet", "Owner's name"]


def workbook(spark, sheets: dict[str, list[list[str]]]):
    names = [(URI, k, name, None) for k, name in enumerate(sheets)]
    cells = [
        (URI, k, name, r, c, value)
        for k, (name, rows) in enumerate(sheets.items())
        for r, row in enumerate(rows)
        for c, value in enumerate(row)
    ]
    return (
        spark.createDataFrame(names, "uri string, sheet_idx int, sheet string, error string"),
        spark.createDataFrame(cells, "uri string, sheet_idx int, sheet string, row_idx long, col_idx int, value string"),
    )


def test_cells_are_sorted_in_parts_of_limited_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "CELLS_AT_ONCE", 2)
    data = [HEADERS, *[[str(2000 + k), "1.5", "Ann"] for k in range(40)]]
    outputs, parts = Outputs(str(tmp_path)), []
    write = outputs.tables.write
    outputs.tables.write = lambda *args, partitions=None: (parts.append(partitions), write(*args, partitions=partitions))
    found = ingest.publish_workbooks(spark, *workbook(spark, {"1": data}), outputs).collect()
    assert parts == [60] and [r.n_rows for r in found] == [40]
