"""Byte decoders on small packages the tests build (made-up content)."""

import io
import os
import struct
import zipfile
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from docmill.operators import assembly
from docmill.plans import corpus
from docmill.sources import hwp, office

W = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
P = ('xmlns:p="http://schemas.openxmlformats.org/presentationml/2006/main" '
     'xmlns:a="http://schemas.openxmlformats.org/drawingml/2006/main" '
     'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"')
S = ('xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
     'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"')
REL = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def package(parts):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def docx_bytes():
    body = (
        f'<w:document {W}><w:body>'
        '<w:p><w:r><w:t>Title</w:t></w:r></w:p><w:p/>'
        '<w:tbl><w:tr><w:tc><w:p><w:r><w:t>a</w:t></w:r></w:p></w:tc>'
        '<w:tc><w:p><w:r><w:t>b</w:t></w:r></w:p><w:p><w:r><w:t>c</w:t></w:r></w:p></w:tc></w:tr></w:tbl>'
        '</w:body></w:document>'
    )
    return package({"word/document.xml": body})


def pptx_bytes():
    pres = f'<p:presentation {P}><p:sldIdLst><p:sldId id="256" r:id="rId2"/></p:sldIdLst></p:presentation>'
    rels = f'<Relationships {REL}><Relationship Id="rId2" Target="slides/slide1.xml"/></Relationships>'
    slide = (
        f'<p:sld {P}><p:cSld><p:spTree><p:nvGrpSpPr/><p:grpSpPr/>'
        '<p:sp><p:txBody><a:p><a:r><a:t>Hel</a:t></a:r><a:r><a:t>lo</a:t></a:r></a:p></p:txBody></p:sp>'
        '<p:pic/></p:spTree></p:cSld></p:sld>'
    )
    return package({"ppt/presentation.xml": pres, "ppt/_rels/presentation.xml.rels": rels, "ppt/slides/slide1.xml": slide})


def xlsx_bytes():
    book = f'<workbook {S}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = f'<Relationships {REL}><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>'
    strings = f'<sst {S}><si><t>k</t></si><si><t>v</t></si><si><t>x|y</t></si></sst>'
    sheet = (
        f'<worksheet {S}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row r="2"><c r="A2"><v>3.5</v></c><c r="B2" t="s"><v>2</v></c></row>'
        '</sheetData></worksheet>'
    )
    return package({"xl/workbook.xml": book, "xl/_rels/workbook.xml.rels": rels, "xl/sharedStrings.xml": strings, "xl/worksheets/sheet1.xml": sheet})


def listing(spark, objects):
    rows = [(i, i, key, content) for i, (key, content) in enumerate(objects)]
    return spark.createDataFrame(rows, "version_id bigint, object_id bigint, object_key string, content binary")


def test_docx_round_trip(spark):
    df = listing(spark, [("a/doc.docx", docx_bytes()), ("a/old.doc", b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1junk"), ("a/cut.docx", docx_bytes()[:40])])
    blocks = office.scan_docx_blocks(df)
    errors = {r.version_id for r in blocks.where(F.col("error").isNotNull()).collect()}
    assert errors == {1, 2}
    assert [r.text for r in assembly.assemble_docx_text(blocks).collect()] == ["Title\n\na|b|c\n"]


def test_pptx_round_trip(spark):
    runs = office.scan_slide_runs(listing(spark, [("deck.pptx", pptx_bytes())]))
    assert [r.text for r in assembly.assemble_slide_text(runs).collect()] == ["Hel\r\nlo\r\n"]


def test_xlsx_round_trip(spark):
    cells = office.scan_sheet_cells(listing(spark, [("book.xlsx", xlsx_bytes())]))
    grid = {r.row_no: r.cells for r in assembly.workbook_rows(cells).collect()}
    assert grid == {0: ["k", None, "v"], 1: ["3.5", "x|y", None]}
    md = assembly.workbook_markdown(cells).first().markdown
    assert md == "|  | k |  | v |\n|---|---|---|---|\n| 0 | 3.5 | x\\|y |  |"


def record(tag, payload, extended=False):
    if extended:
        return struct.pack("<II", tag | (0xFFF << 20), len(payload)) + payload
    return struct.pack("<I", tag | (len(payload) << 20)) + payload


def test_hwp_sections(spark):
    long_text = "가" * 2100  # 4,200 bytes: needs the extended size word
    s0 = record(67, "정책政策\r".encode("utf-16-le")) + record(67, long_text.encode("utf-16-le"), extended=True)
    s2 = record(66, b"\x00" * 4)
    s10 = record(67, "끝".encode("utf-16-le"))
    compressed = {
        "FileHeader": bytes(36) + b"\x01" + bytes(219),
        "BodyText/Section0": zlib.compress(s0)[2:-4],
        "BodyText/Section2": zlib.compress(s2)[2:-4],
        "BodyText/Section10": zlib.compress(s10)[2:-4],
    }
    plain = {"FileHeader": bytes(256), "BodyText/Section0": s10}
    # The opener stands in for the OLE container reader; the section bytes are real.
    containers = {b"one": compressed, b"two": plain}
    records = hwp.scan_hwp_records(listing(spark, [("a.hwp", b"one"), ("b.HWP", b"two")]), opener=containers.__getitem__)
    texts = {r.version_id: r.text for r in assembly.assemble_hwp_text(records).collect()}
    assert texts[0] == "정책\n" + long_text + "\n\n\n끝\n\n"
    assert texts[1] == "끝\n\n"


def test_bytes_that_are_no_container_give_one_error_row(spark):
    rows = hwp.scan_hwp_records(listing(spark, [("x.hwp", b"not an ole file")])).collect()
    assert len(rows) == 1 and rows[0].error


def test_a_folder_of_raw_files_becomes_text_files(spark, scratch):
    files = {
        "a/doc.docx": docx_bytes(),
        "a/deck.pptx": pptx_bytes(),
        "book.xlsx": xlsx_bytes(),
        "b/t.csv": b"k,v\n1,2\n",
        "b/note.txt": "one\r\ntwo".encode(),
        "b/cut.docx": docx_bytes()[:40],
        "b/photo.jpg": b"\xff\xd8",
    }
    for key, data in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/raw/{key}"), exist_ok=True)
        with open(f"{scratch}/raw/{key}", "wb") as out:
            out.write(data)
    found = {r.object_key: r for r in corpus.extract_files(spark, f"{scratch}/raw", f"{scratch}/out").collect()}
    assert {k: r.status for k, r in found.items()} == {k: "ok" for k in files} | {"b/cut.docx": "error", "b/photo.jpg": "unsupported"}

    def text(key):
        with open(f"{scratch}/out/result/text/{found[key].written_path}", encoding="utf-8", newline="") as fh:
            return fh.read()

    assert text("a/doc.docx") == "Title\n\na|b|c\n"
    assert text("a/deck.pptx") == "Hel\r\nlo\r\n"
    assert text("b/note.txt") == "one\ntwo"
    assert text("b/t.csv") == "|  | k | v |\n|---|---|---|\n| 0 | 1 | 2 |"
    assert "3.5" in text("book.xlsx")
    # What is there already is never replaced.
    with pytest.raises(AnalysisException):
        corpus.extract_files(spark, f"{scratch}/raw", f"{scratch}/out")
