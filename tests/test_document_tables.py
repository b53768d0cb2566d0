"""Tables of CSV files and HTML pages; all documents but the samples are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from quire.operators.document_tables import document_tables
from quire.sources.formats import grids


@pytest.mark.parametrize("text, expected", [
    ("a,b\r\n1,2\r\n", [["a", "b"], ["1", "2"]]),
    ("a;b;c,d\n1;2;3", [["a", "b", "c,d"], ["1", "2", "3"]]),
    ('"x;y;z",b\n\n 1 ,"say ""hi""\nthere"', [["x;y;z", "b"], [], [" 1 ", 'say "hi"\nthere']]),
    ("a;b,c\n1;2;3", [["a;b", "c"], ["1;2;3"]]),
    ('"open, and never closed', [["open, and never closed"]]),
    ("", []),
])
def test_csv_rows(text, expected):
    assert list(grids.csv_rows(text)) == expected


@pytest.mark.parametrize("page, expected", [
    ("<table><tr><th>a<th>b<tr><td> 1 &amp;\n 2<td colspan=2><b>x</b>y<br>z</table>", [[["a", "b"], ["1 & 2", "xy z"]]]),
    ("<table><tr><td>out<table><tr><td>in</table>side<td>2</table>", [[["out side", "2"]], [["in"]]]),
    ("<table><caption>No</caption><td>1<tbody><tr></tr><tr><td>2</table>No<td>no", [[["1"], [], ["2"]]]),
    ("<title>T<table><tr><td>a<script>no</script><template><table></table>no</template>b</table><table>", [[["ab"]], []]),
    ("no table", []),
])
def test_html_tables(page, expected):
    assert grids.html_tables(page) == expected


def test_tables_are_typed_by_document(spark):
    page = (
        "<table><tr><td>menu</td></tr></table><table><tr><td>Prices of 2020</td></tr><tr><th>Year<th>Price (£)<th>Note</tr>"
        "<tr><td>2020<td>1.5<td></tr><tr><td>2021<td>2<td>007</tr><tr></tr><tr><td>2022<td>3<td>no</tr></table>"
    )
    files = [
        ("a", "text/html", page.encode()),
        ("b", "text/csv", "stück;zahl\n x ;1\n".encode("latin-1")),
        ("c", "text/csv", b""), ("d", "text/csv", None), ("e", "text/html", b"<![if"), ("f", "text/plain", b"a,b\n1,2"),
    ]
    uris, rec = document_tables(spark.createDataFrame(files, "uri string, mime_type string, content binary"))
    assert sorted(r.uri for r in uris.collect()) == ["a", "b", "c", "d", "e"]
    found = [
        (r.uri, r.table_name, r.row, r.original_name, r.type, r.v_long, r.v_double, r.v_string)
        for r in rec.recovered().orderBy("uri", "table_name", "row", "col_idx").collect()
    ]
    assert found == [
        ("a", "table_2", 0, "Year", "BIGINT", 2020, None, None),
        ("a", "table_2", 0, "Price (£)", "DOUBLE", None, 1.5, None),
        ("a", "table_2", 0, "Note", "BIGINT", None, None, None),
        ("a", "table_2", 1, "Year", "BIGINT", 2021, None, None),
        ("a", "table_2", 1, "Price (£)", "DOUBLE", None, 2.0, None),
        ("a", "table_2", 1, "Note", "BIGINT", 7, None, None),
        ("b", "table_1", 0, "stück", "VARCHAR", None, None, " x "),
        ("b", "table_1", 0, "zahl", "BIGINT", 1, None, None),
    ]
