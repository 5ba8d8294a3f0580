"""Byte decoders on files built here: compound files, workbook dates, and tables without cells."""

import io
import struct
import zipfile
import zlib

import pytest
from pyspark.sql import functions as F

from docmill.functions.replies import parse_objects
from docmill.operators import pdf_layout
from docmill.plans import corpus
from docmill.sources import hwp, office
from docmill.sources.ole import END, FREE, NONE, CompoundFile


def compound_file(streams):
    """A small compound file: streams below 4,096 bytes lie in the small stream, others in sectors."""
    sectors, table = [], []

    def add(data):
        """Append data as a chain of sectors; returns the first."""
        if not data:
            return END
        first, count = len(sectors), -(-len(data) // 512)
        sectors.extend(data[n * 512 : n * 512 + 512].ljust(512, b"\0") for n in range(count))
        table.extend([*range(first + 1, first + count), END])
        return first

    folders = sorted({path.split("/")[0] for path in streams if "/" in path})
    names = ["Root Entry", *folders, *streams]
    small, small_table, places = b"", [], {}
    for path, data in streams.items():
        if len(data) >= 4096:
            places[path] = add(data)
        else:
            first, count = len(small_table), -(-len(data) // 64)
            small += data.ljust(count * 64, b"\0")
            small_table += [*range(first + 1, first + count), END] if count else []
            places[path] = first if count else END
    small_first = add(small)
    table_of_small = add(struct.pack(f"<{len(small_table)}I", *small_table).ljust(-(-len(small_table) // 128) * 512, b"\xff"))
    children = {0: [n for n, name in enumerate(names) if n and "/" not in name], **{1 + k: [n for n, name in enumerate(names) if name.startswith(f"{f}/")] for k, f in enumerate(folders)}}
    # Siblings hang together by their right neighbour.
    right = {a: b for members in children.values() for a, b in zip(members, members[1:])}
    entries = b""
    for n, name in enumerate(names):
        label = name.split("/")[-1].encode("utf-16-le") + b"\0\0"
        kind = 5 if not n else 1 if name in folders else 2
        first, size = (small_first, len(small)) if not n else (0, 0) if kind == 1 else (places[name], len(streams[name]))
        child = children.get(n, [NONE])[0] if kind != 2 else NONE
        entries += struct.pack("<64sHBB3I36sIQ", label, len(label), kind, 1, NONE, right.get(n, NONE), child, b"", first, size)
    directory = add(entries)
    own = len(sectors)
    table.append(0xFFFFFFFD)
    sectors.append(struct.pack(f"<{len(table)}I", *table).ljust(512, b"\xff"))
    header = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + bytes(16) + struct.pack("<5H", 62, 3, 0xFFFE, 9, 6) + bytes(6)
    header += struct.pack("<9I", 0, 1, directory, 0, 4096, table_of_small, 1, END, 0) + struct.pack("<109I", own, *[FREE] * 108)
    return header + b"".join(sectors)


def paragraph(text):
    data = text.encode("utf-16-le")
    return struct.pack("<II", 67 | 0xFFF << 20, len(data)) + data


def test_streams_of_a_compound_file():
    streams = {"FileHeader": bytes(256), "Body/a": b"x" * 10_000, "Body/b": b"small", "Body/none": b"", "Other": bytes(range(200))}
    data = compound_file(streams)
    ole = CompoundFile(data)
    assert {path: ole.read(path) for path in ole.streams} == streams
    for damaged in (b"", data[:100], data[:-600], data[: len(data) // 2], b"PK" + data[2:]):
        with pytest.raises(ValueError):
            CompoundFile(damaged)


def test_hwp_files_are_opened():
    packed = lambda text: zlib.compress(paragraph(text))[2:-4]
    header = bytes(36) + b"\x01" + bytes(219)
    data = compound_file({"FileHeader": header, "BodyText/Section0": packed("첫째"), "BodyText/Section10": packed("가" * 9000), "DocInfo": b"?"})
    assert [(r["section_no"], len(r["text"])) for r in hwp.decode_hwp(data)] == [(0, 2), (10, 9000)]


def workbook(cells, styles, settings=""):
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">{settings}<sheets><sheet name="s" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="s.xml"/></Relationships>',
        "xl/styles.xml": f"<styleSheet {main}>{styles}</styleSheet>",
        "xl/s.xml": f"<worksheet {main}><sheetData><row>{cells}</row></sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_dates_of_workbooks():
    formats = {164: 'yyyy"년"', 165: '0.0"days"', 166: "[Red]0", 167: "[h]:mm", 168: r"0\d", 169: "#,##0;[Red]-0"}
    styles = "<numFmts>" + "".join(f"<numFmt numFmtId='{n}' formatCode='{code}'/>" for n, code in formats.items()) + "</numFmts>"
    used = [0, 14, 22, *formats]
    styles += "<cellXfs>" + "".join(f'<xf numFmtId="{n}"/>' for n in used) + "</cellXfs>"
    cells = "".join(f'<c r="{chr(65 + n)}1" s="{n}"><v>45000.5</v></c>' for n in range(len(used)))
    noon, plain = "2023-03-15 12:00:00", "45000.5"
    assert [r["value"] for r in office.decode_xlsx(workbook(cells, styles))] == [plain, noon, noon, noon, plain, plain, noon, plain, plain]
    other = office.decode_xlsx(workbook(cells, styles, '<workbookPr date1904="1"/>'))
    assert other[1]["value"] == "2027-03-16 12:00:00"
    assert [office.date_text(s) for s in ("1", "59", "61", "0.25", "x", "1e300")] == ["1900-01-01 00:00:00", "1900-02-28 00:00:00", "1900-03-01 00:00:00", "1899-12-31 06:00:00", "x", "1e300"]


def test_raw_files_end_in_texts_and_rejects(spark, scratch):
    sheet = workbook('<c r="A1"><v>1</v></c>', "")
    document = compound_file({"FileHeader": bytes(256), "BodyText/Section0": paragraph("본문")})
    rows = [(1, "a/x.xlsx", sheet), (2, "a/y.hwp", document), (3, "b/y.HWP", document[:900]), (4, "b/z.txt", b"\xef\xbb\xbfone\r\ntwo"), (5, "c.doc", b"?"), (6, "c.txt", None), (7, "a/b/x.xlsx", sheet)]
    spark.createDataFrame([(*r[:2], r[2] and bytearray(r[2])) for r in rows], "version_id bigint, object_key string, content binary").write.parquet(f"{scratch}/raw_files.parquet")
    found = {r.version_id: (r.format, r.status, r.text) for r in corpus.extract_raw_files(spark, scratch, f"{scratch}/out").collect()}
    table = "|  | 1 |\n|---|---|"
    assert found == {1: ("xlsx", "ok", table), 2: ("hwp", "ok", "본문\n\n"), 3: ("hwp", "error", None), 4: ("txt", "ok", "one\ntwo"), 5: ("docx", "unsupported", None), 6: ("txt", "error", None), 7: ("xlsx", "ok", table)}
    assert spark.read.option("recursiveFileLookup", "true").text(f"{scratch}/out/result/text", wholetext=True).count() == 4
    assert spark.read.parquet(f"{scratch}/out/result/rejects").count() == 3


def test_tables_stand_where_they_were(spark):
    line = lambda n, top, text: (1, 0, "text", n, 0.0, top, 9.0, top + 1, text, None, None)
    table = lambda n, top, grid: (1, 0, "table", n, 0.0, top, 9.0, top + 0.5, None, grid, None)
    rows = [line(0, 1.0, "a"), line(1, 2.0, "b."), table(0, 3.0, [["k|"], ["(cid:12)v"]]), line(2, 4.0, "c"), table(1, 5.0, None), line(3, 6.0, None)]
    elements = spark.createDataFrame(rows, "version_id bigint, page_no int, kind string, seq int, x0 double, top double, x1 double, bottom double, text string, grid array<array<string>>, error string")
    assert pdf_layout.assemble_pdf_text(elements, tables="keep").first().text == "a b.\n\n|  | k\\| |\n|---|---|\n| 0 | v |\nc  "


def test_replies_that_close_the_list_themselves(spark):
    # Made-up replies; only the first two are lists of objects.
    replies = ['{"q":"x"},{"q":"]"}', '{"q":"],\\"z\\":["}', '{"q":"x"}],"z":[{"q":"y"}', '{"q":"x"}],"items":[{"q":"y"}', '{"q":"x"}] , "closed":1,"z":[{"q":"y"}']
    rows = spark.createDataFrame([(r,) for r in replies], "reply string").select(parse_objects(F.col("reply")).alias("found")).collect()
    assert [r.found and [o["q"] for o in r.found] for r in rows] == [["x", "]"], ['],"z":['], None, None, None]
