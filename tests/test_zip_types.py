import io
import zipfile

import pytest

from quire.operators import triage

ODS = "application/vnd.oasis.opendocument.spreadsheet"
FILLER = bytes(range(256)) * 800


def archive(members, comment=b"", compression=zipfile.ZIP_STORED):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", compression) as zf:
        for name, data in members:
            zf.writestr(name, data)
        zf.comment = comment
    return out.getvalue()


sheet = archive([("mimetype", ODS), ("content.xml", FILLER)])
# Files made up for the test, with the type that their contents give.
FILES = {
    "document": (archive([("a", FILLER), ("word/document.xml", b"x")]), triage.DOCX),
    "workbook": (archive([("a", FILLER), ("xl/workbook.xml", b"x")]), triage.XLSX),
    "type named first": (sheet, ODS),
    "type named last": (archive([("a", FILLER), ("mimetype", ODS)]), ODS),
    "type compressed": (archive([("mimetype", ODS * 9)], compression=zipfile.ZIP_DEFLATED), ODS * 9),
    "long type": (archive([("mimetype", "x" * 2000)]), "x" * 2000),
    "empty type": (archive([("mimetype", "")]), triage.ZIP),
    "damaged type": (sheet.replace(ODS.encode(), ODS.upper().encode()), None),
    "plain archive": (archive([("mimetypes.txt", FILLER)]), triage.ZIP),
    "no members": (archive([]), triage.ZIP),
    "long comment": (archive([("word/a", FILLER)], comment=b"c" * 65_535), triage.DOCX),
    "comment with a signature": (archive([("a", FILLER)], comment=b"PK\5\6"), None),
    "more members than 16 bits count": (archive([("xl/a", b"")] + [(str(k), b"") for k in range(65_540)]), triage.XLSX),
    "cut off": (sheet[:-30], None),
    "two letters": (b"PK", None),
    "empty": (b"", None),
    "missing": (None, None),
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [(name, f"{name}.unknown", data) for name, (data, _) in FILES.items()]
    return spark.createDataFrame(rows, "uri string, file_name string, content binary")


def test_types_of_zip_files(files):
    found = {r.uri: (r.mime_type, r.from_content) for r in triage.detect_mime(files).drop("content").collect()}
    assert found == {name: (mime or triage.OCTET, mime is not None) for name, (_, mime) in FILES.items()}


def test_members_stay_out_of_python(files):
    archive_part, start = triage._zip_parts(files.content)
    sent = {r[0]: r[1] for r in files.select("uri", triage.F.length(archive_part) + triage.F.length(start)).collect()}
    assert all(sent[name] < 1000 for name in ("document", "workbook", "type named first"))
