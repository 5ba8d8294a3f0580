"""Assembling one text per document from decoder rows (Word, slides, HWP, sheets, CSV).

Each assembly aggregates in two levels - first per block, slide, section or
row, then per document - and sorts inside the aggregate, so the result never
depends on input order or partitioning and no single group has to hold more
than one level of a large document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmill.functions.markdown import rule_line, table_line
from docmill.functions.text import ordered_join, strip_control, strip_han


def good_versions(rows: DataFrame) -> DataFrame:
    """Versions of a decoder table with no error row."""
    return (
        rows.groupBy("version_id")
        .agg(F.max(F.col("error").isNotNull()).alias("_bad"))
        .where(~F.col("_bad"))
        .select("version_id")
    )


def _join_documents(pieces: DataFrame, order: list[str], versions: DataFrame) -> DataFrame:
    docs = pieces.groupBy("version_id").agg(
        ordered_join(F.collect_list(F.struct(*order, "piece"))).alias("text")
    )
    return versions.join(docs, "version_id", "left").select(
        "version_id", F.coalesce("text", F.lit("")).alias("text")
    )


def assemble_docx_text(blocks: DataFrame) -> DataFrame:
    """Paragraph -> text + '\\n'; table row -> every cell paragraph joined by '|' + '\\n'."""
    versions = good_versions(blocks)
    valid = blocks.where(F.col("error").isNull())
    text = F.coalesce("text", F.lit(""))
    paragraphs = valid.where(F.col("kind") == "paragraph").select(
        "version_id", "block_no", F.lit(0).alias("row_no"), F.concat(text, F.lit("\n")).alias("piece")
    )
    rows = (
        valid.where(F.col("kind") == "table")
        .groupBy("version_id", "block_no", "row_no")
        .agg(F.collect_list(F.struct("cell_no", "para_no", text.alias("piece"))).alias("_cells"))
        .select("version_id", "block_no", "row_no", F.concat(ordered_join(F.col("_cells"), "|"), F.lit("\n")).alias("piece"))
    )
    return _join_documents(paragraphs.unionByName(rows), ["block_no", "row_no"], versions)


def assemble_slide_text(runs: DataFrame) -> DataFrame:
    """Every run of every text-bearing shape, in slide order, followed by CRLF."""
    versions = good_versions(runs)
    valid = runs.where(F.col("error").isNull() & ~F.col("has_text_frame").eqNullSafe(False))
    slides = (
        valid.groupBy("version_id", "slide_no")
        .agg(
            F.collect_list(
                F.struct("shape_no", "para_no", "run_no", F.concat(F.coalesce("text", F.lit("")), F.lit("\r\n")).alias("piece"))
            ).alias("_runs")
        )
        .select("version_id", "slide_no", ordered_join(F.col("_runs")).alias("piece"))
    )
    return _join_documents(slides, ["slide_no"], versions)


def assemble_hwp_text(records: DataFrame, text_tag: int = 67) -> DataFrame:
    """Tag-67 records with Han and control characters removed, '\\n' per record and per section."""
    versions = good_versions(records)
    valid = records.where(F.col("error").isNull())
    cleaned = strip_control(strip_han(F.coalesce("text", F.lit(""))))
    piece = F.when(F.col("tag") == text_tag, F.struct("record_no", F.concat(cleaned, F.lit("\n")).alias("piece")))
    # Aggregate every record, not only tag 67, so sections without text still add '\n'.
    sections = (
        valid.groupBy("version_id", "section_no")
        .agg(F.collect_list(piece).alias("_recs"))
        .select("version_id", "section_no", F.concat(ordered_join(F.col("_recs")), F.lit("\n")).alias("piece"))
    )
    return _join_documents(sections, ["section_no"], versions)


def workbook_rows(cells: DataFrame, sheet_no: int = 0) -> DataFrame:
    """First-sheet rows as full-width cell arrays, plus an error row per bad workbook.

    Width is 1 + the greatest col_no on the sheet; a missing cell is NULL.
    """
    bad = cells.where(F.col("error").isNotNull()).groupBy("version_id").agg(F.min("error").alias("error"))
    sheet = cells.where(F.col("error").isNull() & (F.col("sheet_no") == sheet_no)).join(
        bad.select("version_id"), "version_id", "left_anti"
    )
    widths = sheet.groupBy("version_id").agg((F.max("col_no") + 1).alias("width"))
    rows = (
        sheet.groupBy("version_id", "row_no")
        .agg(F.map_from_entries(F.array_distinct(F.collect_list(F.struct("col_no", "value")))).alias("_m"))
        .join(widths, "version_id")
        .select(
            "version_id",
            "row_no",
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.col("width") - 1, F.lit(0))),
                lambda c: F.try_element_at(F.col("_m"), c),
            ).alias("cells"),
            F.lit(None).cast("string").alias("error"),
        )
    )
    errors = bad.select("version_id", F.lit(None).cast("int").alias("row_no"), F.lit(None).cast("array<string>").alias("cells"), "error")
    return rows.unionByName(errors)


def rows_markdown(rows: DataFrame, width: str = "max") -> DataFrame:
    """Markdown of tables given as (version_id, row_no, cells) rows; row 0 is the header.

    One aggregate per table gathers its rows; the lines are then rendered with
    array functions on the sorted rows.  Body rows are numbered from 0 in
    row_no order.  ``width`` is 'max' (the widest row) or 'header' (the
    header's length, in which case tables with a longer row are left out).
    """
    tables = rows.groupBy("version_id").agg(
        F.collect_list(F.struct("row_no", "cells")).alias("_rows"),
        F.max(F.size("cells")).alias("_longest"),
        F.max(F.when(F.col("row_no") == 0, F.size("cells"))).alias("_header_width"),
    )
    if width == "header":
        tables = tables.where(F.col("_header_width").isNotNull() & (F.col("_longest") <= F.col("_header_width")))
        w = F.col("_header_width")
    else:
        w = F.greatest(F.coalesce(F.col("_longest"), F.lit(0)), F.lit(0))
    ordered = F.array_sort("_rows")
    header = F.try_element_at(F.filter(ordered, lambda r: r["row_no"] == 0), F.lit(1))["cells"]
    body = F.filter(ordered, lambda r: r["row_no"] > 0)

    def padded(cells):
        cells = F.coalesce(cells, F.array().cast("array<string>"))
        return F.concat(cells, F.array_repeat(F.lit(""), F.greatest(w - F.size(cells), F.lit(0))))

    lines = F.concat(
        F.array(table_line(F.lit(""), padded(header)), rule_line(w)),
        F.transform(body, lambda r, i: table_line(i.cast("string"), padded(r["cells"]))),
    )
    return tables.select("version_id", F.array_join(lines, "\n").alias("markdown"))


def workbook_markdown(cells: DataFrame, sheet_no: int = 0) -> DataFrame:
    """First sheet of each good workbook as a Markdown table with an index column."""
    rows = workbook_rows(cells, sheet_no).where(F.col("error").isNull())
    return rows_markdown(rows, width="max")
