"""File decoders on small files written by the tests (all content is made up)."""

from __future__ import annotations

import io
import zipfile
import zlib

import pytest

from quire.operators import convert as C
from quire.operators import triage as T
from quire.sources.formats import html

W_NS = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
S_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
OFFICE_NS = 'xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0"'
TEXT_NS = 'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"'
TABLE_NS = 'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0"'


def build_pdf(pages: list[bytes], title: str | None = None, compress: bool = False) -> bytes:
    objs = [b"<< /Type /Catalog /Pages 2 0 R >>"]
    kids = " ".join(f"{3 + 2 * i} 0 R" for i in range(len(pages))).encode()
    objs.append(b"<< /Type /Pages /Kids [" + kids + b"] /Count " + str(len(pages)).encode() + b" >>")
    for i, content in enumerate(pages):
        objs.append(b"<< /Type /Page /Parent 2 0 R /Contents " + str(4 + 2 * i).encode() + b" 0 R >>")
        data = zlib.compress(content) if compress else content
        filt = b" /Filter /FlateDecode" if compress else b""
        objs.append(b"<< /Length " + str(len(data)).encode() + filt + b" >>\nstream\n" + data + b"\nendstream")
    if title is not None:
        objs.append(b"<< /Title (" + title.encode("latin-1") + b") >>")
    out = b"%PDF-1.4\n"
    for n, body in enumerate(objs, start=1):
        out += str(n).encode() + b" 0 obj\n" + body + b"\nendobj\n"
    return out + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def zipped(files: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)
    return buf.getvalue()


def docx(paragraphs: list[tuple[str | None, str]]) -> bytes:
    body = ""
    for style, text in paragraphs:
        ppr = f'<w:pPr><w:pStyle w:val="{style}"/></w:pPr>' if style else ""
        body += f"<w:p>{ppr}<w:r><w:t>{text}</w:t></w:r></w:p>"
    xml = f'<w:document xmlns:w="{W_NS}"><w:body>{body}</w:body></w:document>'
    return zipped({"[Content_Types].xml": "<Types/>", "word/document.xml": xml})


def test_corrupt_zip_is_an_error_row():
    row = C._convert_one(T.DOCX, b"PK\x03\x04 truncated")
    assert row["error"] and row["markdown"] is None


def test_html_drops_scripts_and_keeps_structure():
    page = (
        "<html><head><title>Report</title><style>p{}</style></head><body>"
        "<script>var s = '</p>';</script><h1>Main</h1><p>Some <b>bold text<p>Next"
        "<ul><li>one</li><li>two</li></ul><table><tr><td>a</td><td>b</td></tr></table>"
    )
    title, md = html.read_html(page)
    assert title == "Report"
    assert "# Main" in md and "- one" in md and "| a | b |" in md
    assert "var s" not in md and "p{}" not in md


def test_detect_mime_content_first_then_extension(spark):
    rows = [
        ("file:///i/report.txt", "report.txt", build_pdf([b"BT (x) Tj ET"])),  # a PDF named .txt
        ("file:///i/image.pdf", "image.pdf", b"\x89PNG\r\n\x1a\n rest"),
        ("file:///i/doc.bin", "doc.bin", docx([(None, "x")])),
        ("file:///i/book", "book", zipped({"xl/workbook.xml": "<w/>"})),
        ("file:///i/text.odt", "text.odt", zipped({"mimetype": "application/vnd.oasis.opendocument.text"})),
        ("file:///i/archive.ZIP", "archive.ZIP", zipped({"a.txt": "a"})),
        ("file:///i/broken.docx", "broken.docx", b"PK\x03\x04 not really"),
        ("file:///i/empty.md", "empty.md", b""),
        ("file:///i/.hidden", ".hidden", b"plain"),
        ("file:///i/page.HTM", "page.HTM", b"<html></html>"),
    ]
    df = spark.createDataFrame([(u, n, bytearray(c)) for u, n, c in rows], "uri string, file_name string, content binary")
    got = {r.file_name: (r.mime_type, r.from_content) for r in T.detect_mime(df).collect()}
    assert got == {
        "report.txt": (T.PDF, True),
        "image.pdf": (T.PNG, True),
        "doc.bin": (T.DOCX, True),
        "book": (T.XLSX, True),
        "text.odt": (T.ODT, True),
        "archive.ZIP": (T.ZIP, True),
        "broken.docx": (T.DOCX, False),
        "empty.md": ("text/markdown", False),
        ".hidden": (T.OCTET, False),
        "page.HTM": ("text/html", False),
    }


def test_workbook_failing_part_way_keeps_only_its_error_row(spark):
    wb = (
        f'<workbook xmlns="{S_NS}" xmlns:r="{R_NS}"><sheets>'
        '<sheet name="1" sheetId="1" r:id="rId1"/><sheet name="2" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    good = f'<worksheet xmlns="{S_NS}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ok</t></is></c></row></sheetData></worksheet>'
    broken = f'<worksheet xmlns="{S_NS}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row><row'  # cut short on purpose
    bad = zipped({"xl/workbook.xml": wb, "xl/_rels/workbook.xml.rels": rels,
                  "xl/worksheets/sheet1.xml": good, "xl/worksheets/sheet2.xml": broken})
    fine = zipped({"xl/workbook.xml": wb.replace('<sheet name="2" sheetId="2" r:id="rId2"/>', ""),
                   "xl/_rels/workbook.xml.rels": rels, "xl/worksheets/sheet1.xml": good})
    files = spark.createDataFrame(
        [("file:///a/bad.xlsx", bytearray(bad)), ("file:///a/fine.xlsx", bytearray(fine))], "uri string, content binary"
    )
    decoded = C.decode_workbooks(files)
    sheets_rows = sorted((r.uri, r.sheet_idx, r.sheet, r.error is not None) for r in C.sheets_of(decoded).collect())
    assert sheets_rows == [("file:///a/bad.xlsx", None, None, True), ("file:///a/fine.xlsx", 0, "1", False)]
    cells = [(r.uri, r.value) for r in C.cells_of(decoded).collect()]
    assert cells == [("file:///a/fine.xlsx", "ok")]
