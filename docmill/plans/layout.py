"""Jobs over the decoder tables: PDF layout, document assembly and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.functions import text as T
from docmill.operators import assembly, pdf_layout
from docmill.sources.tables import read_table


def _pdf(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pdf_elements")


def exclude_table_text(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    return pdf_layout.exclude_table_text(_pdf(spark, root), compat).select("version_id", "page_no", "seq", "text")


def exclude_table_text_compat(spark: SparkSession, root: str) -> DataFrame:
    return exclude_table_text(spark, root, compat=True)


def merge_page_elements(spark: SparkSession, root: str) -> DataFrame:
    return pdf_layout.merge_page_elements(_pdf(spark, root)).select("version_id", "page_no", "kind", "seq", "y", "x0")


def merge_page_elements_compat(spark: SparkSession, root: str) -> DataFrame:
    return pdf_layout.merge_page_elements(_pdf(spark, root), compat=True).select("version_id", "page_no", "y", "kind", "seq")


def order_page_blocks(spark: SparkSession, root: str) -> DataFrame:
    blocks = pdf_layout.valid_elements(_pdf(spark, root))
    return pdf_layout.order_page_blocks(blocks).select("version_id", "page_no", "kind", "seq", "y", "block_no")


def apply_table_policy(spark: SparkSession, root: str) -> DataFrame:
    blocks = pdf_layout.apply_table_policy(pdf_layout.merge_page_elements(_pdf(spark, root)), "drop")
    return blocks.select("version_id", "page_no", "seq", "text")


def apply_table_policy_compat(spark: SparkSession, root: str) -> DataFrame:
    merged = pdf_layout.merge_page_elements(_pdf(spark, root), compat=True)
    return pdf_layout.apply_table_policy(merged, "drop", compat=True).select("version_id", "page_no", "seq", "text")


def keep_tables_policy_compat(spark: SparkSession, root: str) -> DataFrame:
    merged = pdf_layout.merge_page_elements(_pdf(spark, root), compat=True)
    return pdf_layout.apply_table_policy(merged, "keep", compat=True).select("version_id", "page_no", "y", "kind", "seq")


def clean_table_cells(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    return pdf_layout.clean_table_cells(_pdf(spark, root), compat)


def clean_table_cells_compat(spark: SparkSession, root: str) -> DataFrame:
    return clean_table_cells(spark, root, compat=True)


def render_markdown_tables(spark: SparkSession, root: str) -> DataFrame:
    return pdf_layout.render_markdown_tables(_pdf(spark, root))


def assemble_pdf_text(spark: SparkSession, root: str) -> DataFrame:
    return pdf_layout.assemble_pdf_text(_pdf(spark, root))


def assemble_pdf_text_keep_tables(spark: SparkSession, root: str) -> DataFrame:
    return pdf_layout.assemble_pdf_text(_pdf(spark, root), tables="keep")


def assemble_pdf_text_compat(spark: SparkSession, root: str) -> DataFrame:
    return pdf_layout.assemble_pdf_text(_pdf(spark, root), tables="drop", compat=True)


def strip_glyph_markers(spark: SparkSession, root: str) -> DataFrame:
    lines = pdf_layout.valid_elements(_pdf(spark, root)).where(F.col("kind") == "text")
    return lines.select("version_id", "page_no", "seq", T.strip_glyph_markers(F.col("text")).alias("text"))


def assemble_docx_text(spark: SparkSession, root: str) -> DataFrame:
    return assembly.assemble_docx_text(read_table(spark, root, "docx_blocks"))


def assemble_slide_text(spark: SparkSession, root: str) -> DataFrame:
    return assembly.assemble_slide_text(read_table(spark, root, "slide_runs"))


def assemble_hwp_text(spark: SparkSession, root: str) -> DataFrame:
    return assembly.assemble_hwp_text(read_table(spark, root, "hwp_records"))


def _paragraph_records(spark: SparkSession, root: str) -> DataFrame:
    records = read_table(spark, root, "hwp_records")
    return records.where((F.col("tag") == 67) & F.col("error").isNull())


def strip_han(spark: SparkSession, root: str) -> DataFrame:
    return _paragraph_records(spark, root).select(
        "version_id", "section_no", "record_no", T.strip_han(F.col("text")).alias("text")
    )


def strip_control(spark: SparkSession, root: str) -> DataFrame:
    return _paragraph_records(spark, root).select(
        "version_id", "section_no", "record_no", T.strip_control(F.col("text")).alias("text")
    )


def scan_workbook_tables(spark: SparkSession, root: str) -> DataFrame:
    return assembly.workbook_rows(read_table(spark, root, "sheet_cells"))


def workbook_markdown(spark: SparkSession, root: str) -> DataFrame:
    return assembly.workbook_markdown(read_table(spark, root, "sheet_cells"))


def scan_csv_tables(spark: SparkSession, root: str) -> DataFrame:
    from docmill.sources.csv_tables import scan_csv_tables as scan

    return scan(read_table(spark, root, "bucket_objects"))


def csv_markdown(spark: SparkSession, root: str) -> DataFrame:
    from docmill.sources.csv_tables import csv_markdown as render

    return render(read_table(spark, root, "bucket_objects"))
