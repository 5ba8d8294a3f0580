"""Word, PowerPoint and Excel files read from their XML parts with the standard library.

The rows match the decoder tables: ``docx_blocks``, ``slide_runs`` and
``sheet_cells``.  Legacy binary files (.doc, .ppt, .xls) and anything that is
not a readable zip package give one error row.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame

from docmill.sources.decoding import decode_objects

NS = {
    "w": "http://schemas.openxmlformats.org/wordprocessingml/2006/main",
    "a": "http://schemas.openxmlformats.org/drawingml/2006/main",
    "p": "http://schemas.openxmlformats.org/presentationml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "s": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
DOCX_BLOCKS = "version_id bigint, block_no int, kind string, row_no int, cell_no int, para_no int, text string, error string"
SLIDE_RUNS = "version_id bigint, slide_no int, shape_no int, has_text_frame boolean, para_no int, run_no int, text string, error string"
SHEET_CELLS = "version_id bigint, sheet_no int, sheet_name string, row_no int, col_no int, value string, error string"


def _q(prefix: str, tag: str) -> str:
    return f"{{{NS[prefix]}}}{tag}"


def _part(z: zipfile.ZipFile, name: str) -> ET.Element:
    with z.open(name) as part:  # parsed while it inflates
        return ET.parse(part).getroot()


def _rels(z: zipfile.ZipFile, part: str) -> dict[str, str]:
    folder, base = posixpath.split(part)
    name = posixpath.join(folder, "_rels", base + ".rels")
    if name not in z.namelist():
        return {}
    out = {}
    for rel in _part(z, name).findall("rel:Relationship", NS):
        target = rel.get("Target", "")
        out[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(folder, target))
    return out


def _paragraph_text(p: ET.Element) -> str:
    """Text of a Word paragraph: run text, tabs as '\\t', breaks as '\\n'.

    Only runs count, in the paragraph or in its links: tab stops are part of the
    paragraph's properties, and a text box is kept twice, the second time as a fallback.
    """
    runs = [r for child in p for r in ([child] if child.tag == _q("w", "r") else child.iterfind("w:r", NS) if child.tag == _q("w", "hyperlink") else [])]
    parts = []
    for el in (part for run in runs for part in run):
        if el.tag == _q("w", "t"):
            parts.append(el.text or "")
        elif el.tag == _q("w", "tab"):
            parts.append("\t")
        elif el.tag in (_q("w", "br"), _q("w", "cr")):
            parts.append("\n")
    return "".join(parts)


def decode_docx(content: bytes) -> list[dict]:
    """Body paragraphs and top-level tables in order; each cell paragraph is a row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        body = _part(z, "word/document.xml").find("w:body", NS)
    rows: list[dict] = []
    block = 0
    for child in list(body) if body is not None else []:
        if child.tag == _q("w", "p"):
            rows.append({"block_no": block, "kind": "paragraph", "row_no": 0, "cell_no": 0, "para_no": 0, "text": _paragraph_text(child)})
            block += 1
        elif child.tag == _q("w", "tbl"):
            for r, tr in enumerate(child.findall("w:tr", NS)):
                for c, tc in enumerate(tr.findall("w:tc", NS)):
                    for k, p in enumerate(tc.findall("w:p", NS)):
                        rows.append({"block_no": block, "kind": "table", "row_no": r, "cell_no": c, "para_no": k, "text": _paragraph_text(p)})
            block += 1
    return rows


def decode_pptx(content: bytes) -> list[dict]:
    """Slides in presentation order; top-level shapes; one row per text run."""
    rows: list[dict] = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        pres = "ppt/presentation.xml"
        rels = _rels(z, pres)
        ids = _part(z, pres).find("p:sldIdLst", NS)
        slides = [rels[s.get(_q("r", "id"))] for s in (list(ids) if ids is not None else [])]
        for slide_no, name in enumerate(slides):
            tree = _part(z, name).find("p:cSld/p:spTree", NS)
            shapes = [el for el in list(tree) if el.tag not in (_q("p", "nvGrpSpPr"), _q("p", "grpSpPr"), _q("p", "extLst"))] if tree is not None else []
            for shape_no, shape in enumerate(shapes):
                body = shape.find("p:txBody", NS) if shape.tag == _q("p", "sp") else None
                if body is None:
                    rows.append({"slide_no": slide_no, "shape_no": shape_no, "has_text_frame": False, "para_no": 0, "run_no": 0, "text": None})
                    continue
                for para_no, para in enumerate(body.findall("a:p", NS)):
                    for run_no, run in enumerate(para.findall("a:r", NS)):
                        t = run.find("a:t", NS)
                        rows.append({
                            "slide_no": slide_no, "shape_no": shape_no, "has_text_frame": True,
                            "para_no": para_no, "run_no": run_no, "text": (t.text or "") if t is not None else "",
                        })
    return rows


_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Built-in number formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a number format that are shown as they are: quoted or escaped text, colours and locales.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|_.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = _part(z, "xl/styles.xml")
    own = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iterfind("s:numFmts/s:numFmt", NS)}
    dates = {n for n, code in own.items() if re.search("[dmyhs]", _FORMAT_TEXT.sub("", code.split(";")[0]), re.IGNORECASE)}
    formats = [int(xf.get("numFmtId", "0")) for xf in styles.iterfind("s:cellXfs/s:xf", NS)]
    return {n for n, f in enumerate(formats) if f in dates or f in DATE_FORMATS and f not in own}


def date_text(serial: str, from_1904: bool = False) -> str:
    """A stored day number as ``yyyy-MM-dd HH:mm:ss``; one that is no date stays as it is.

    Day 60 is 29 February 1900, which never was: days before it count from a day later.
    """
    try:
        days = float(serial)
        first = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 31 if days < 60 else 30)
        return str(first + dt.timedelta(seconds=round(days * 86400)))
    except (ValueError, OverflowError):
        return serial


def decode_xlsx(content: bytes) -> list[dict]:
    """Every cell of every sheet as text: shared strings resolved, dates written out, other numbers as stored."""
    rows: list[dict] = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in _part(z, "xl/sharedStrings.xml").findall("s:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(_q("s", "t"))))
        book = "xl/workbook.xml"
        rels, dates = _rels(z, book), _date_styles(z)
        workbook = _part(z, book)
        settings = workbook.find("s:workbookPr", NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        sheets = workbook.find("s:sheets", NS)
        for sheet_no, sheet in enumerate(list(sheets) if sheets is not None else []):
            name = sheet.get("name")
            data = _part(z, rels[sheet.get(_q("r", "id"))]).find("s:sheetData", NS)
            for row in list(data) if data is not None else []:
                for c in row.findall("s:c", NS):
                    match = _CELL_REF.fullmatch(c.get("r", ""))
                    if not match:
                        continue
                    kind, v = c.get("t"), c.find("s:v", NS)
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        value = "".join(t.text or "" for t in c.iter(_q("s", "t")))
                    elif kind == "b" and v is not None:
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text if v is not None else None
                        if value and kind in (None, "n") and int(c.get("s", "0")) in dates:
                            value = date_text(value, from_1904)
                    rows.append({
                        "sheet_no": sheet_no, "sheet_name": name,
                        "row_no": int(match.group(2)) - 1, "col_no": _column_index(match.group(1)), "value": value,
                    })
    return rows


def _legacy_guard(decoder):
    def run(content: bytes) -> list[dict]:
        if content[:8] == b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1":
            raise ValueError("legacy binary Office file is not supported")
        return decoder(content)

    return run


def scan_docx_blocks(listing: DataFrame) -> DataFrame:
    return decode_objects(listing, "docx", _legacy_guard(decode_docx), DOCX_BLOCKS)


def scan_slide_runs(listing: DataFrame) -> DataFrame:
    return decode_objects(listing, "pptx", _legacy_guard(decode_pptx), SLIDE_RUNS)


def scan_sheet_cells(listing: DataFrame) -> DataFrame:
    return decode_objects(listing, "xlsx", _legacy_guard(decode_xlsx), SHEET_CELLS)
