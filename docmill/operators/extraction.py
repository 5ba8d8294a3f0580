"""Corpus extraction: one status and one text per object, and where it goes.

Statuses are computed once from the current version of every object and the
decoder tables' error rows; the corpus side, the rejects side, the summary
and the text sink all derive from that one computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmill.functions.paths import flat_out_path, is_legacy, key_area, route_format
from docmill.functions.text import decode_utf8, normalise_text
from docmill.operators import assembly, pdf_layout
from docmill.operators.routing import mark_collisions
from docmill.sources.listing import latest_versions

# Decoder table of each decoded format.
DECODER_TABLES = {
    "pdf": "pdf_elements",
    "docx": "docx_blocks",
    "pptx": "slide_runs",
    "hwp": "hwp_records",
    "xlsx": "sheet_cells",
}


def decoder_errors(decoded: dict[str, DataFrame]) -> DataFrame:
    """(version_id, format, message) for every file a decoder could not read."""
    parts = [
        df.where(F.col("error").isNotNull()).select("version_id", F.lit(fmt).alias("format"), "error")
        for fmt, df in decoded.items()
    ]
    errors = parts[0]
    for part in parts[1:]:
        errors = errors.unionByName(part)
    return errors.groupBy("version_id", "format").agg(F.min("error").alias("decode_error"))


FACT_COLUMNS = ["object_key", "size_bytes", "fetch_error", "format", "legacy", "fetched", "utf8_ok"]


def current_objects(listing: DataFrame, payloads: bool = False) -> DataFrame:
    """Current version of each object with the facts a status needs.

    Facts are computed per listing row before the one ``max_by`` aggregate.
    With ``payloads`` the same single scan also yields the decoded text of
    text files and the bytes of CSV files for the current version only, so the
    listing's bytes are read once for the whole extraction.
    """
    key = F.col("object_key")
    fmt = route_format(key)
    decoded = decode_utf8(F.col("content"))
    cols = [
        "object_id",
        "version_id",
        "modified_at",
        "object_key",
        "size_bytes",
        "fetch_error",
        fmt.alias("format"),
        is_legacy(key).alias("legacy"),
        F.col("content").isNotNull().alias("fetched"),
        F.when(fmt.isin("txt", "csv"), decoded.isNotNull()).alias("utf8_ok"),
    ]
    keep = list(FACT_COLUMNS)
    if payloads:
        cols += [
            F.when(fmt == "txt", normalise_text(decoded)).alias("txt_text"),
            F.when(fmt == "csv", F.col("content")).alias("csv_content"),
        ]
        keep += ["txt_text", "csv_content"]
    return latest_versions(listing.select(*cols), keep)


def extraction_status(
    listing: DataFrame, decoded: dict[str, DataFrame], current: DataFrame | None = None
) -> DataFrame:
    """Status per object (current version): ok, unsupported or error, with reason and message.

    The text of text files (``txt_text``) stays on its row if ``current`` has it.
    """
    current = current_objects(listing) if current is None else current
    objects = current.join(decoder_errors(decoded), ["version_id", "format"], "left")
    unsupported = (F.col("format") == "invalid") | F.col("legacy")
    status = (
        F.when(~F.col("fetched"), "error")
        .when(unsupported, "unsupported")
        .when(F.col("format").isin("txt", "csv") & ~F.col("utf8_ok"), "error")
        .when(F.col("decode_error").isNotNull(), "error")
        .otherwise("ok")
    )
    reason = (
        F.when(~F.col("fetched"), "fetch")
        .when(unsupported, "unsupported")
        .when(status == "error", "decode")
    )
    message = (
        F.when(~F.col("fetched"), F.col("fetch_error"))
        .when(F.col("legacy"), F.concat(F.lit("legacy binary format not supported: "), F.col("object_key")))
        .when(unsupported, F.concat(F.lit("no extraction route for key: "), F.col("object_key")))
        .when(F.col("format").isin("txt", "csv") & ~F.col("utf8_ok"), F.lit("content is not valid UTF-8"))
        .when(F.col("decode_error").isNotNull(), F.col("decode_error"))
    )
    return objects.select(
        "object_id",
        "version_id",
        "object_key",
        "size_bytes",
        "format",
        status.alias("status"),
        reason.alias("reason"),
        message.alias("message"),
        *[c for c in ("txt_text",) if c in objects.columns],
    )


def route_by_status(status: DataFrame) -> DataFrame:
    """Every object on exactly one side: 'corpus' (ok) or 'rejects' with a reason."""
    ok = F.col("status") == "ok"
    return status.select(
        "object_id",
        "status",
        F.when(ok, "corpus").otherwise("rejects").alias("destination"),
        F.when(~ok, F.col("reason")).alias("reason"),
        F.when(~ok, F.coalesce("message", F.lit("unknown"))).alias("message"),
    )


def extraction_summary(status: DataFrame) -> DataFrame:
    """Objects and bytes per (area, format, status)."""
    return status.groupBy(key_area(F.col("object_key")).alias("area"), "format", "status").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").cast("bigint").alias("n_bytes")
    )


def document_texts(
    current: DataFrame, decoded: dict[str, DataFrame], tables: str = "drop", compat: bool = False
) -> DataFrame:
    """(version_id, text) of current versions that went through a decoder or are CSV files.

    ``current`` comes from ``current_objects(listing, payloads=True)``.
    Decoder rows are narrowed to current versions before assembly.
    """
    from docmill.sources.csv_tables import parse_csv_versions, records_markdown

    ids = current.select("version_id")

    def only_current(df: DataFrame) -> DataFrame:
        return df.join(ids, "version_id", "left_semi")

    csv_versions = current.where(F.col("csv_content").isNotNull()).select(
        "version_id", F.col("csv_content").alias("content")
    )
    parts = [
        records_markdown(parse_csv_versions(csv_versions), width="max").select("version_id", F.col("markdown").alias("text")),
        assembly.workbook_markdown(only_current(decoded["xlsx"])).select("version_id", F.col("markdown").alias("text")),
        assembly.assemble_docx_text(only_current(decoded["docx"])),
        assembly.assemble_slide_text(only_current(decoded["pptx"])),
        assembly.assemble_hwp_text(only_current(decoded["hwp"])),
        pdf_layout.assemble_pdf_text(only_current(decoded["pdf"]), tables=tables, compat=compat),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def extract_corpus(
    listing: DataFrame,
    decoded: dict[str, DataFrame],
    tables: str = "drop",
    compat: bool = False,
    current: DataFrame | None = None,
) -> DataFrame:
    """One row per object: current version, format, status, text (ok only) and message.

    Pass ``current`` (from ``current_objects(listing, payloads=True)``, ideally
    stored or checkpointed) to share one scan of the listing's bytes.
    """
    current = current_objects(listing, payloads=True) if current is None else current
    status = extraction_status(listing, decoded, current)
    texts = document_texts(current, decoded, tables, compat)
    joined = status.join(texts, "version_id", "left")
    ok = F.col("status") == "ok"
    return joined.select(
        "object_id",
        "version_id",
        "object_key",
        "format",
        "status",
        F.when(ok, F.coalesce("txt_text", "text", F.lit(""))).alias("text"),
        F.when(~ok, F.col("message")).alias("message"),
    )


def own_path(digits: int = 8) -> Column:
    """``out_path`` with a digest of the object's key before its suffix."""
    digest = F.substring(F.md5(F.encode(F.col("object_key"), "UTF-8")), 1, digits)
    return F.concat(F.expr("substr(out_path, 1, length(out_path) - 4)"), F.lit("."), digest, F.lit(".txt"))


def text_corpus_paths(corpus: DataFrame) -> DataFrame:
    """Output paths for ok objects; colliding names keep one winner, others get a key hash."""
    ok = corpus.where(F.col("status") == "ok").select(
        "object_id",
        "object_key",
        *[c for c in ("text",) if c in corpus.columns],
        key_area(F.col("object_key")).alias("area"),
        flat_out_path(F.col("object_key")).alias("out_path"),
    )
    marked = mark_collisions(ok)
    return marked.withColumn("written_path", F.when(F.col("is_winner"), F.col("out_path")).otherwise(own_path()))
