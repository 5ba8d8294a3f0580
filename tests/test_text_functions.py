import pytest
from pyspark.sql import functions as F

from docmill.functions import paths as P
from docmill.functions import text as T


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,expected", [("a\nb.\nc?\nd", "a b.\nc?\nd"), ("a.\n\nb", "a.\n b"), ("a. \nb", "a.  b")]
)
def test_reflow(spark, text, expected):
    assert one(spark, text, T.reflow) == expected
    assert len(expected) == len(text)


def test_cleaning_expressions(spark):
    assert one(spark, "a(cid:12)b(cid:)c", T.strip_glyph_markers) == "ab(cid:)c"
    assert one(spark, "정책(政策)㐀", T.strip_han) == "정책()㐀"
    assert one(spark, "a\tb\u0001c d\r\n", T.strip_control) == "abc d"
    assert one(spark, "x​yz", T.strip_control) == "xyz"
    assert one(spark, "\t a b \n", T.unicode_strip) == "a b"
    assert one(spark, "\n", T.unicode_strip) == ""
    assert one(spark, "　a ", T.unicode_strip) == "a"


@pytest.mark.parametrize("line,kept", [("a|b", True), ("a|b|c", False), ("\n", True)])
def test_pipe_rule(spark, line, kept):
    assert (one(spark, line, T.pipe_count) <= 1) is kept


def test_bom_and_newlines(spark):
    df = spark.createDataFrame([(bytearray("﻿a\r\nb\rc﻿".encode()),), (bytearray(b"\xff\xfe"),)], "c binary")
    out = [r.t for r in df.select(T.normalise_text(T.decode_utf8(F.col("c"))).alias("t")).collect()]
    assert out == ["a\nb\nc﻿", None]


@pytest.mark.parametrize(
    "key,suffix,fmt,legacy",
    [
        ("hr/2020/a.PDF", ".PDF", "pdf", False),
        ("a/.pdf", None, "invalid", False),
        ("a/b", None, "invalid", False),
        ("x/report.doc", ".doc", "docx", True),
        ("보고서 최종.XLS", ".XLS", "xlsx", True),
        ("page.html", ".html", "invalid", False),
        ("a.tar.gz", ".gz", "invalid", False),
        ("_notes.txt", ".txt", "txt", False),
    ],
)
def test_routes(spark, key, suffix, fmt, legacy):
    row = spark.createDataFrame([(key,)], "k string").select(
        P.key_suffix(F.col("k")).alias("s"), P.route_format(F.col("k")).alias("f"), P.is_legacy(F.col("k")).alias("l")
    ).first()
    assert (row.s, row.f, row.l) == (suffix, fmt, legacy)


@pytest.mark.parametrize(
    "key,area,out", [("hr/2020/a.PDF", "hr", "hr/a.PDF.txt"), ("hr/2021/a.PDF", "hr", "hr/a.PDF.txt"), ("b.txt", "", "b.txt.txt")]
)
def test_output_paths(spark, key, area, out):
    row = spark.createDataFrame([(key,)], "k string").select(
        P.key_area(F.col("k")).alias("a"), P.flat_out_path(F.col("k")).alias("o")
    ).first()
    assert (row.a, row.o) == (area, out)
