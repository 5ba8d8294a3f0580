"""Unpadded Markdown pipe tables with a zero-based index column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_cell(cell: Column) -> Column:
    """NULL -> '', newline -> space, '|' -> '\\|'."""
    return F.replace(F.replace(F.coalesce(cell, F.lit("")), F.lit("\n"), F.lit(" ")), F.lit("|"), F.lit("\\|"))


def pad_cells(cells: Column, width: Column) -> Column:
    """Cells padded with '' up to ``width`` (longer rows keep every cell)."""
    missing = F.greatest(width - F.coalesce(F.size(cells), F.lit(0)), F.lit(0))
    return F.concat(F.coalesce(cells, F.array().cast("array<string>")), F.array_repeat(F.lit(""), missing))


def table_line(first: Column, cells: Column) -> Column:
    """'| first | c1 | ... | cn |' with every cell escaped."""
    parts = F.concat(F.array(first), F.transform(cells, escape_cell))
    return F.concat(F.lit("| "), F.array_join(parts, " | "), F.lit(" |"))


def rule_line(width: Column) -> Column:
    return F.concat(F.lit("|"), F.repeat(F.lit("---|"), width + 1))


def grid_markdown(grid: Column, width: Column | None = None) -> Column:
    """Render a whole grid (row 0 = header) held in one array<array<string>> value."""
    header = F.coalesce(F.try_element_at(grid, F.lit(1)), F.array().cast("array<string>"))
    w = F.size(header) if width is None else width
    body = F.slice(grid, 2, F.greatest(F.size(grid) - 1, F.lit(0)))
    body_lines = F.transform(
        body, lambda row, i: table_line(i.cast("string"), pad_cells(row, w))
    )
    head = table_line(F.lit(""), pad_cells(header, w))
    return F.array_join(F.concat(F.array(head, rule_line(w)), body_lines), "\n")
