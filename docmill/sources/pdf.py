"""PDF text lines and tables with page boxes, through an optional PDF library.

Decoding PDF layout is a per-file library job (``pdfplumber``); this module
only runs it on the executors and shapes its output into ``pdf_elements``
rows.  Without the library each PDF gives one error row naming it.  Page
layout decisions (masking, ordering, table policy) are Spark steps in
``docmill.operators.pdf_layout``.
"""

from __future__ import annotations

import io

from pyspark.sql import DataFrame

from docmill.sources.decoding import decode_objects

PDF_ELEMENTS = (
    "version_id bigint, page_no int, kind string, seq int, x0 double, top double, x1 double, bottom double, "
    "text string, grid array<array<string>>, error string"
)


def decode_pdf(content: bytes) -> list[dict]:
    try:
        import pdfplumber
    except ImportError as exc:
        raise RuntimeError("decoding PDF needs the pdfplumber package") from exc
    rows = []
    with pdfplumber.open(io.BytesIO(content)) as pdf:
        for page_no, page in enumerate(pdf.pages):
            for seq, table in enumerate(page.find_tables()):
                x0, top, x1, bottom = table.bbox
                rows.append({"page_no": page_no, "kind": "table", "seq": seq, "x0": x0, "top": top, "x1": x1, "bottom": bottom, "grid": table.extract()})
            for seq, line in enumerate(page.extract_text_lines()):
                rows.append({"page_no": page_no, "kind": "text", "seq": seq, "x0": line["x0"], "top": line["top"], "x1": line["x1"], "bottom": line["bottom"], "text": line["text"]})
    return rows


def scan_pdf_elements(listing: DataFrame, decoder=decode_pdf) -> DataFrame:
    return decode_objects(listing, "pdf", decoder, PDF_ELEMENTS)
