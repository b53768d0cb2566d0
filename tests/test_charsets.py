"""Text files in the character sets of their countries (all content is made up)."""

import datetime as dt

import pytest

from quire.plans import ingest
from quire.sources.outputs import Outputs

JAPANESE = "# 会議の記録\n\n本日は新しい倉庫についての話し合いがありました。来週までに見積もりを出してください。"
FRENCH = "# Résumé\n\nL’été dernier, « la société » a dépensé 35 € pour des œuvres très légères – déjà payées."
TEXTS = [
    (JAPANESE, ["shift_jis", "euc_jp", "utf-16", "utf-16-le", "utf-16-be", "utf-8", "utf-8-sig", "utf-32"]),
    (FRENCH, ["cp1252", "utf-16", "utf-16-le", "utf-8"]),
    ("Größe und Länge der Öfen prüfen; später für Köln ändern.", ["latin-1", "cp1252", "utf-16-be"]),
    ("Новый склад откроется в понедельник, заявки принимаются до пятницы. Это не касается возврата.", ["cp1251", "koi8_r", "utf-16"]),
    ("Η νέα αποθήκη ανοίγει τη Δευτέρα και οι αιτήσεις γίνονται δεκτές μέχρι την Παρασκευή.", ["cp1253", "utf-8"]),
    ("我们的新仓库下个月要开了，大家可以来看一看。这是一个很大的地方，有人会在那里等你们。", ["gb2312", "gb18030", "utf-16"]),
    ("我們的新倉庫下個月要開了，大家可以來看一看。這是一個很大的地方，有人會在那裡等你們。", ["big5"]),
    ("새 창고는 월요일에 문을 엽니다. 신청은 금요일까지 받습니다.", ["euc_kr", "utf-16"]),
    ("plain words only\r\n", ["ascii", "utf-16", "utf-16-le"]),
    ("", ["utf-8"]),
]


def test_ingestion_reads_detected_charsets(spark, tmp_path):
    files = {
        "wide.txt": FRENCH.encode("utf-16"),
        "wide-unmarked.md": FRENCH.encode("utf-16-le"),
        "japan.md": JAPANESE.encode("shift_jis"),
        "west.md": FRENCH.encode("cp1252"),
        "table.csv": "Größe,Länge\n1,2\n".encode("cp1252"),
    }
    seen = dt.datetime(2024, 1, 1)
    inbox = spark.createDataFrame(
        [(f"file:///in/{name}", name, len(data), seen, bytearray(data)) for name, data in files.items()],
        "uri string, file_name string, length long, modified_at timestamp, content binary",
    )
    allowed = spark.createDataFrame(
        [("text/plain", "text"), ("text/markdown", "text"), ("text/csv", "text")], "mime_type string, family string"
    )
    outputs = Outputs(str(tmp_path))
    found = ingest.run_batch(spark, ingest.route_inbox(inbox, allowed), outputs, 1).collect()
    assert {r.doc_name: (r.status, r.n_chunks) for r in found} == {name.split(".")[0]: ("ok", 1) for name in files}
    chunks = {r.uri.rsplit("/")[-1]: (r.headings, r.text) for r in outputs.chunks.read(spark).collect()}
    heading, text = FRENCH[2:].split("\n\n")
    assert chunks["wide.txt"] == chunks["wide-unmarked.md"] == chunks["west.md"] == ([heading], text)
    assert chunks["japan.md"] == ([JAPANESE[2:].split("\n\n")[0]], JAPANESE.split("\n\n")[1])
    assert "Größe | Länge" in chunks["table.csv"][1]
