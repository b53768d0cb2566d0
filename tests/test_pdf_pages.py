"""Pages of PDFs as office programs write them (all content is made up for the test)."""

import zlib

from quire.operators.convert import pdf_pages


def stream(number: int, head: bytes, content: bytes) -> bytes:
    data = zlib.compress(content)
    return b"%d 0 obj\n<< %s /Filter /FlateDecode /Length %d >>\nstream\n%s\nendstream\nendobj\n" % (
        number, head, len(data), data)


def packed(number: int, objects: dict[int, bytes]) -> bytes:
    """An object stream."""
    places, body = b"", b""
    for k, value in objects.items():
        places += b"%d %d " % (k, len(body))
        body += value + b"\n"
    return stream(number, b"/Type /ObjStm /N %d /First %d" % (len(objects), len(places)), places + body)


OBJECTS = {
    1: b"<< /Type /Catalog /Pages 2 0 R >>",
    2: b"<< /Type /Pages /Count 2 /Kids [3 0 R 4 0 R] /Resources << /Font << /A 5 0 R /U 6 0 R >> >> >>",
    3: b"<< /Type /Page /Parent 2 0 R /Contents [10 0 R 11 0 R] >>",
    4: b"<< /Type /Page /Parent 2 0 R >>",
    5: b"<< /Type /Font /Subtype /Type1 /Encoding /WinAnsiEncoding >>",
    6: b"<< /Type /Font /Subtype /Type0 /Encoding /Identity-H /ToUnicode 12 0 R >>",
}
MAP = (b"1 begincodespacerange <0000> <FFFF> endcodespacerange 1 beginbfchar <0003> <D83EDDEA> endbfchar "
       b"2 beginbfrange <0010> <0012> <0430> <0020> <0021> [<4E2D> <6587>] endbfrange")
PAGE = b"BT /A 10 Tf 12 TL 50 700 Td (f(x) = \\(1\\\\ \\2005) Tj T* [(Spl) -18 <6974>] TJ 0 0 Td ( line) Tj T* () Tj ET"
PDF = b"%PDF-1.5\n" + stream(10, b"", PAGE) + stream(11, b"", b"BT /U 9 Tf 50 600 Td <00100012000300200021> Tj ET") + (
    stream(12, b"", MAP) + packed(13, OBJECTS) + stream(14, b"/Type /XRef /Root 1 0 R", b""))
FIRST = ["f(x) = (1\\ €5", "Split line", "", "ав🧪中文"]


def test_one_row_per_page_and_one_for_an_unreadable_file(spark):
    files = spark.createDataFrame([("a", PDF), ("b", b"%PDF-1.5 junk"), ("c", b""), ("d", None)], "uri string, content binary")
    rows = {(r.uri, r.page): r for r in pdf_pages(files).collect()}
    assert set(rows) == {("a", 1), ("a", 2), ("b", None), ("c", None), ("d", None)}
    assert rows["a", 1].text == "\n".join(FIRST) and rows["a", 2].text == "" and rows["a", 2].num_pages == 2
    assert all(r.error and r.num_pages is None for (uri, _), r in rows.items() if uri != "a")
