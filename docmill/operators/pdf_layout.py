"""PDF page layout: masking, merging, ordering, table policy and assembly.

Decoders emit one row per text line or table with a page box.  These steps
decide which elements reach the text and in what order.  Every step is keyed
by ``(version_id, page_no)``: a page is bounded in size, so even a document
with a huge number of pages spreads over many groups and tasks.

``compat=True`` gives the legacy layout behaviour, for outputs that must
match texts produced earlier: only the first table of a page masks text,
elements with the same integer top overwrite each other, dropping tables
loses the page's text and keeping tables loses the text after the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmill.functions.markdown import grid_markdown
from docmill.functions.text import ordered_join, reflow, strip_glyph_markers

PAGE = ["version_id", "page_no"]


def valid_elements(elements: DataFrame) -> DataFrame:
    """Decoded elements of files without an error row."""
    return elements.where(F.col("error").isNull() & F.col("kind").isin("text", "table"))


def good_versions(elements: DataFrame) -> DataFrame:
    """Versions with no error row: the documents an assembly step reports."""
    return elements.groupBy("version_id").agg(
        F.max(F.col("error").isNotNull()).alias("_bad")
    ).where(~F.col("_bad")).select("version_id")


def _y(top: Column) -> Column:
    return top.try_cast("int")


def exclude_table_text(elements: DataFrame, compat: bool = False) -> DataFrame:
    """Text lines not strictly inside a table of their page (all four sides).

    With ``compat`` only the page's first detected table (seq 0) masks.

    The boxes of a page's tables are gathered into one array, so each line meets
    its page in a single join.  Coordinates that are NULL never compare, and a line or table
    with such a side is not masked by it.
    """
    valid = valid_elements(elements)
    lines = valid.where(F.col("kind") == "text")
    tables = valid.where(F.col("kind") == "table")
    if compat:
        tables = tables.where(F.col("seq") == 0)
    boxes = tables.groupBy(*PAGE).agg(F.collect_list(F.struct("x0", "top", "x1", "bottom")).alias("boxes"))

    def holds(box: Column) -> Column:
        return (box["x0"] < F.col("x0")) & (box["top"] < F.col("top")) & (box["x1"] > F.col("x1")) & (box["bottom"] > F.col("bottom"))

    masked = F.coalesce(F.exists("boxes", holds), F.lit(False))
    return lines.join(boxes, PAGE, "left").where(~masked).select(lines.columns)


def merge_page_elements(elements: DataFrame, compat: bool = False) -> DataFrame:
    """Tables plus surviving lines, each with y = top truncated to an integer.

    By default every element is kept.  With ``compat`` one element survives per
    (page, y): the text line with the greatest seq if any, else the table with
    the greatest seq, as a dictionary keyed by y would leave it.
    """
    tables = valid_elements(elements).where(F.col("kind") == "table")
    blocks = exclude_table_text(elements, compat).unionByName(tables).withColumn("y", _y(F.col("top")))
    if not compat:
        return blocks
    survivor = F.max_by(
        F.struct(*[F.col(c) for c in blocks.columns if c not in ("version_id", "page_no", "y")]),
        F.struct((F.col("kind") == "text").alias("is_text"), F.col("seq")),
    )
    return blocks.groupBy(*PAGE, "y").agg(survivor.alias("b")).select(*PAGE, "y", "b.*")


def order_page_blocks(blocks: DataFrame) -> DataFrame:
    """block_no: 0..n-1 per page, by y, then x0, then kind ('table' first), then seq."""
    if "y" not in blocks.columns:
        blocks = blocks.withColumn("y", _y(F.col("top")))
    w = Window.partitionBy(*PAGE).orderBy("y", "x0", "kind", "seq")
    return blocks.withColumn("block_no", (F.row_number().over(w) - 1).cast("int"))


def apply_table_policy(blocks: DataFrame, tables: str = "drop", compat: bool = False) -> DataFrame:
    """Decide which merged blocks reach the text.

    * ``drop``: tables are removed, every line kept.
    * ``keep``: everything kept.
    * ``drop`` + compat: a page with a surviving table keeps nothing.
    * ``keep`` + compat: on a page with tables, a line survives only if some
      table lies below it.
    """
    if tables not in ("drop", "keep"):
        raise ValueError("tables must be 'drop' or 'keep'")
    if not compat:
        return blocks.where(F.col("kind") == "text") if tables == "drop" else blocks
    is_table = F.col("kind") == "table"
    page = Window.partitionBy(*PAGE)
    marked = blocks.withColumn("_n_tables", F.count(F.when(is_table, 1)).over(page)).withColumn(
        "_last_table_y", F.max(F.when(is_table, F.col("y"))).over(page)
    )
    if tables == "drop":
        kept = marked.where((F.col("_n_tables") == 0) & ~is_table)
    else:
        kept = marked.where((F.col("_n_tables") == 0) | is_table | (F.col("y") < F.col("_last_table_y")))
    return kept.drop("_n_tables", "_last_table_y")


def clean_cells(cells: Column, compat: bool = False) -> Column:
    """Body-cell cleaning: NUL removed and 'Ÿ' (U+0178) turned into '*'.

    ``compat`` replaces only whole cells equal to NUL or 'Ÿ'.
    """
    if compat:
        return F.transform(
            cells,
            lambda c: F.when(c == "\u0000", F.lit("")).when(c == "Ÿ", F.lit("*")).otherwise(c),
        )
    return F.transform(cells, lambda c: F.replace(F.replace(c, F.lit("\u0000"), F.lit("")), F.lit("Ÿ"), F.lit("*")))


def clean_grid(grid: Column, compat: bool = False) -> Column:
    """Clean every body row (row 0 is the header and stays as it is)."""
    return F.transform(grid, lambda row, i: F.when(i == 0, row).otherwise(clean_cells(row, compat)))


def clean_table_cells(elements: DataFrame, compat: bool = False) -> DataFrame:
    """One row per grid row with cleaned body cells."""
    tables = valid_elements(elements).where(F.col("kind") == "table")
    rows = tables.select(*PAGE, "seq", F.posexplode("grid").alias("row_no", "cells"))
    return rows.select(
        *PAGE,
        "seq",
        F.col("row_no").cast("int").alias("row_no"),
        F.when(F.col("row_no") == 0, F.col("cells")).otherwise(clean_cells(F.col("cells"), compat)).alias("cells"),
    )


def table_markdown(grid: Column, compat: bool = False) -> Column:
    return grid_markdown(clean_grid(F.coalesce(grid, F.array().cast("array<array<string>>")), compat))


def render_markdown_tables(elements: DataFrame, compat: bool = False) -> DataFrame:
    tables = valid_elements(elements).where(F.col("kind") == "table")
    return tables.select(*PAGE, "seq", table_markdown(F.col("grid"), compat).alias("markdown"))


def assemble_pages(blocks: DataFrame, compat: bool = False, with_tables: bool = True) -> DataFrame:
    """Page pieces from policy-filtered blocks: (version_id, page_no, piece).

    Runs of consecutive text lines are reflowed together; a table becomes
    '\\n' + Markdown + '\\n' between them.  A run is identified by the number
    of tables before it on the page, so no per-page loop is needed.
    """
    order = ["y", "x0", "kind", "seq"]
    is_table = F.col("kind") == "table"
    if not with_tables:
        # Only text lines reach the page: one run per page, no window needed.
        pieces = blocks.groupBy(*PAGE).agg(
            F.collect_list(F.struct(*order, F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("piece"))).alias("_p")
        )
        return pieces.select(*PAGE, strip_glyph_markers(reflow(ordered_join(F.col("_p")))).alias("piece"))
    w = Window.partitionBy(*PAGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = blocks.withColumn("_run", F.coalesce(F.count(F.when(is_table, 1)).over(w), F.lit(0)))
    text_runs = (
        numbered.where(~is_table)
        .groupBy(*PAGE, "_run")
        .agg(F.collect_list(F.struct(*order, F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("piece"))).alias("_p"))
        .select(*PAGE, F.col("_run").alias("_k"), F.lit(0).alias("_t"), reflow(ordered_join(F.col("_p"))).alias("piece"))
    )
    table_pieces = numbered.where(is_table).select(
        *PAGE,
        F.col("_run").alias("_k"),
        F.lit(1).alias("_t"),
        # A table whose cells weren't read has nothing to show.
        F.when(F.col("grid").isNull() & F.lit(not compat), "").otherwise(F.concat(F.lit("\n"), table_markdown(F.col("grid"), compat), F.lit("\n"))).alias("piece"),
    )
    pieces = text_runs.unionByName(table_pieces)
    return pieces.groupBy(*PAGE).agg(
        strip_glyph_markers(ordered_join(F.collect_list(F.struct("_k", "_t", "piece")))).alias("piece")
    )


def assemble_documents(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """Concatenate page pieces in page order; documents without pages give ''."""
    docs = pages.groupBy("version_id").agg(
        ordered_join(F.collect_list(F.struct("page_no", "piece"))).alias("text")
    )
    return versions.join(docs, "version_id", "left").select(
        "version_id", F.coalesce("text", F.lit("")).alias("text")
    )


def assemble_pdf_text(elements: DataFrame, tables: str = "drop", compat: bool = False) -> DataFrame:
    """Each PDF's text: mask, merge, apply the table policy, reflow, strip markers.

    Two aggregation levels (page, then document) keep any one group small:
    the first level is spread over every page, the second joins one string
    per page.
    """
    blocks = apply_table_policy(merge_page_elements(elements, compat), tables, compat)
    pages = assemble_pages(blocks, compat, with_tables=tables == "keep")
    return assemble_documents(pages, good_versions(elements))
