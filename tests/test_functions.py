"""Column functions: canonical URIs, file-name parts and the number grammar."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quire.functions import numbers as N
from quire.functions import uri as U


def test_canonical_uri_encodes_raw_paths_and_keeps_encoded_ones(spark):
    rows = [
        ("file:///srv/inbox/daily export.csv", "file:///srv/inbox/daily%20export.csv"),
        ("file:///srv/inbox/daily%20export.csv", "file:///srv/inbox/daily%20export.csv"),
        ("file:///srv/inbox/a+b 100%.txt", "file:///srv/inbox/a%2Bb%20100%25.txt"),
        ("file:///srv/inbox/frå (1)~x*.md", "file:///srv/inbox/fr%C3%A5%20%281%29~x%2A.md"),
        ("file:///srv/inbox/plain-name_1.pdf", "file:///srv/inbox/plain-name_1.pdf"),
    ]
    df = spark.createDataFrame(rows, "raw string, want string")
    got = df.select(U.canonical_uri(F.col("raw")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_stem_and_extension_of_odd_names(spark):
    rows = [
        ("report.PDF", "report", "pdf"),
        ("a.tar.gz", "a.tar", "gz"),
        (".bashrc", ".bashrc", ""),
        (".~lock.book.xlsx#", ".~lock.book", "xlsx#"),
        ("README", "README", ""),
        ("trailing.", "trailing", ""),
        ("_hidden.md", "_hidden", "md"),
    ]
    df = spark.createDataFrame(rows, "name string, stem string, ext string")
    got = df.select(
        U.stem(F.col("name")).alias("s"), U.file_extension(F.col("name")).alias("e"), "stem", "ext"
    ).collect()
    assert [(r.s, r.e) for r in got] == [(r.stem, r.ext) for r in got]


def test_uri_file_name_decodes_last_segment(spark):
    df = spark.createDataFrame([("file:///srv/inbox/a%20b%2Bc%25.txt",)], "uri string")
    assert df.select(U.uri_file_name(F.col("uri"))).first()[0] == "a b+c%.txt"


def test_number_grammar(spark):
    values = ["12", " -7 ", "007", "1_000", "1.5", ".5", "5.", "1e3", "-inf", "nan", "1d", "0x10", "",
              "9223372036854775808", "12a", "1__0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {
        r.v: (r.is_long, r.is_double, r.lv, r.dv)
        for r in df.select(
            "v",
            N.is_long(F.col("v")).alias("is_long"),
            N.is_double(F.col("v")).alias("is_double"),
            N.parse_long(F.col("v")).alias("lv"),
            N.parse_double(F.col("v")).alias("dv"),
        ).collect()
    }
    assert got["12"][:3] == (True, True, 12)
    assert got[" -7 "][:3] == (True, True, -7)
    assert got["007"][2] == 7
    assert got["1_000"][:2] == (False, True) and got["1_000"][3] == 1000.0
    for v in ("1.5", ".5", "5.", "1e3"):
        assert got[v][:2] == (False, True)
    assert got["-inf"][3] == -math.inf
    assert math.isnan(got["nan"][3])
    for v in ("1d", "0x10", "", "12a", "1__0"):
        assert got[v][:2] == (False, False)
    assert got["9223372036854775808"][0] is False
