"""Object-key expressions: suffix, extraction route, area and output path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last '.' plus non-dot characters at the end of the final key segment,
# with some character before that '.' in the segment ('a/.pdf' has none).
SUFFIX = r"[^/](\.[^./]+)\z"

# Lower-cased suffix -> extraction route.  Legacy binary Office suffixes share
# a route with their XML successors but are reported as unsupported.
ROUTES = {
    ".pdf": "pdf",
    ".hwp": "hwp",
    ".docx": "docx",
    ".doc": "docx",
    ".txt": "txt",
    ".xlsx": "xlsx",
    ".xls": "xlsx",
    ".csv": "csv",
    ".pptx": "pptx",
    ".ppt": "pptx",
}
LEGACY_SUFFIXES = (".doc", ".ppt", ".xls")
FORMATS = ("pdf", "hwp", "docx", "txt", "xlsx", "csv", "pptx")


def key_suffix(key: Column) -> Column:
    """The key's suffix with its case kept, or NULL."""
    return F.nullif(F.regexp_extract(key, SUFFIX, 1), F.lit(""))


def route_format(key: Column) -> Column:
    """One of the seven routes, or 'invalid' (one regex evaluation and one map lookup)."""
    routes = F.create_map(*[F.lit(x) for pair in ROUTES.items() for x in pair])
    return F.coalesce(F.try_element_at(routes, F.lower(key_suffix(key))), F.lit("invalid"))


def is_legacy(key: Column) -> Column:
    return F.coalesce(F.lower(key_suffix(key)).isin(*LEGACY_SUFFIXES), F.lit(False))


def key_area(key: Column) -> Column:
    """First path segment, or '' for a key without a folder."""
    return F.when(key.contains("/"), F.substring_index(key, "/", 1)).otherwise(F.lit(""))


def key_file_name(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def flat_out_path(key: Column) -> Column:
    """area/file_name.txt with middle folders dropped, or file_name.txt at top level."""
    return F.concat(F.concat_ws("/", F.nullif(key_area(key), F.lit("")), key_file_name(key)), F.lit(".txt"))
