"""Jobs over a corpus folder: listing, routing, text files, extraction and sinks.

Each function takes a session and the folder holding the corpus tables and
returns a DataFrame; the ones that publish something also write it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.functions.paths import route_format
from docmill.operators import catalog, extraction, routing, text_lines
from docmill.operators.dataset import version_sources
from docmill.operators.extraction import DECODER_TABLES
from docmill.operators.prompts import render_prompts as add_prompts
from docmill.session import work_dir
from docmill.sinks.files import write_text_files
from docmill.sources import hwp, office, pdf
from docmill.sources import listing as src
from docmill.sources.tables import read_table


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bucket_objects")


def decoded_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {fmt: read_table(spark, root, name) for fmt, name in DECODER_TABLES.items()}


def scan_objects(spark: SparkSession, root: str) -> DataFrame:
    return src.scan_objects(_listing(spark, root)).select(
        "version_id", "object_id", "object_key", "size_bytes", "etag", "modified_at", "listed_at", "content", "fetched"
    )


def route_formats(spark: SparkSession, root: str) -> DataFrame:
    return routing.route_formats(_listing(spark, root))


def derive_output_paths(spark: SparkSession, root: str) -> DataFrame:
    return routing.derive_output_paths(_listing(spark, root))


def resolve_output_collisions(spark: SparkSession, root: str) -> DataFrame:
    return routing.resolve_output_collisions(_listing(spark, root))


def extract_text_files(spark: SparkSession, root: str) -> DataFrame:
    return text_lines.extract_text_files(_listing(spark, root))


def corpus_lines(spark: SparkSession, root: str, latest_only: bool = False) -> DataFrame:
    return text_lines.split_lines(text_lines.text_documents(_listing(spark, root), latest_only))


def split_lines(spark: SparkSession, root: str) -> DataFrame:
    return corpus_lines(spark, root)


def head_lines(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    return text_lines.head_lines(corpus_lines(spark, root), n)


def drop_table_lines(spark: SparkSession, root: str) -> DataFrame:
    return text_lines.drop_table_lines(corpus_lines(spark, root))


def reflow_text(spark: SparkSession, root: str) -> DataFrame:
    return text_lines.reflow_text(text_lines.text_documents(_listing(spark, root)))


def render_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Local-flow prompts: every line with at most one pipe, trimmed."""
    lines = text_lines.line_contexts(text_lines.drop_table_lines(corpus_lines(spark, root)))
    return add_prompts(lines.select("version_id", "line_no", "context"))


def attach_source(spark: SparkSession, root: str) -> DataFrame:
    return version_sources(_listing(spark, root), read_table(spark, root, "source_manifest"))


def manifest_coverage(spark: SparkSession, root: str) -> DataFrame:
    return catalog.manifest_coverage(_listing(spark, root), read_table(spark, root, "source_manifest"))


def upsert_object_catalog(spark: SparkSession, root: str, catalog_path: str | None = None) -> DataFrame:
    """Merge the listing into the catalog table (a fresh one unless a path is given)."""
    from docmill.plans.incremental import merge_into_catalog

    return merge_into_catalog(spark, _listing(spark, root), catalog_path or work_dir(spark, "catalog"))


DEFAULT_SINCE = dt.datetime(2025, 1, 1)


def changed_objects_since(
    spark: SparkSession,
    root: str,
    since: dt.datetime = DEFAULT_SINCE,
    state_path: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """New or changed versions since the committed mark (``since`` on a first run)."""
    from docmill.plans.incremental import ingest_changed_objects

    base = work_dir(spark, "changes")
    return ingest_changed_objects(
        spark, _listing(spark, root), state_path or f"{base}/state", out or f"{base}/changes", since
    )


def extraction_status(spark: SparkSession, root: str) -> DataFrame:
    status = extraction.extraction_status(_listing(spark, root), decoded_tables(spark, root))
    return status.select("object_id", "version_id", "object_key", "format", "status")


def route_by_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both sides from one status computation, stored once; rejects are also written alone.

    The routed statuses are written to ``out``/routed and read back, so the
    rejects table and the returned corpus/rejects split are the same rows.
    """
    status = extraction.extraction_status(_listing(spark, root), decoded_tables(spark, root))
    target = out or work_dir(spark, "routed")
    extraction.route_by_status(status).write.parquet(f"{target}/routed")
    routed = spark.read.parquet(f"{target}/routed")
    routed.where(F.col("destination") == "rejects").write.parquet(f"{target}/rejects")
    return routed


def extraction_summary(spark: SparkSession, root: str) -> DataFrame:
    status = extraction.extraction_status(_listing(spark, root), decoded_tables(spark, root))
    return extraction.extraction_summary(status)


def extract_corpus(spark: SparkSession, root: str, tables: str = "drop", compat: bool = False) -> DataFrame:
    """One text and status per object.

    The current versions, with text-file text and CSV bytes, come from one scan
    of the listing and are checkpointed to the shared checkpoint folder, so the
    listing's bytes are read once however many branches use them.
    """
    listing = _listing(spark, root)
    work_dir(spark, "extract")  # makes sure the checkpoint folder is set
    current = extraction.current_objects(listing, payloads=True).checkpoint()
    return extraction.extract_corpus(listing, decoded_tables(spark, root), tables, compat, current)


def _write_and_keep_receipts(paths: DataFrame, target: str, base: str) -> DataFrame:
    """Write the texts and store one receipt per file, with an error if it failed."""
    write_text_files(paths.select("written_path", "text"), target).write.parquet(f"{base}/receipts")
    return paths.sparkSession.read.parquet(f"{base}/receipts")


def _write_texts(corpus: DataFrame, out_root: str | None) -> DataFrame:
    """Write every ok text of ``corpus``; returns the rows of the files that were written.

    The paths and texts are stored once, so the files written and the rows
    returned come from the same computation.  Files that could not be written
    are not returned; they are in the ``receipts`` table with their error.
    """
    base = work_dir(corpus.sparkSession, "text-corpus")
    extraction.text_corpus_paths(corpus).write.parquet(f"{base}/paths")
    paths = corpus.sparkSession.read.parquet(f"{base}/paths")
    receipts = _write_and_keep_receipts(paths, out_root or f"{base}/text", base)
    return paths.join(receipts.where("error IS NULL").select("written_path"), "written_path", "left_semi")


def write_text_corpus(spark: SparkSession, root: str, out_root: str | None = None, tables: str = "drop") -> DataFrame:
    """Write every ok object's text to ``out_root``/written_path and return the paths."""
    written = _write_texts(extract_corpus(spark, root, tables), out_root)
    return written.select("object_id", "object_key", "area", "out_path", "written_path", "is_winner")


def write_corpus_with_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the corpus with the tables of PDF files as Markdown where they stand on the page."""
    written = _write_texts(extract_corpus(spark, root, tables="keep"), out_root)
    return written.select("object_id", "object_key", "written_path", "text")


def _decode_and_extract(files: DataFrame, target: str, tables: str) -> DataFrame:
    """Decode files given as listing rows and extract their corpus; see ``extract_bucket_corpus``.

    Files are stored by format, so a decoder opens only its own.  Decoder rows are stored too, as
    errors and texts both come from them.
    """
    spark = files.sparkSession
    files = files.withColumn("route", route_format(F.col("object_key")))
    files.write.partitionBy("route").parquet(f"{target}/bucket_objects.parquet")
    listing = spark.read.schema(files.schema).parquet(f"{target}/bucket_objects.parquet")
    scans = {"pdf": pdf.scan_pdf_elements, "docx": office.scan_docx_blocks, "pptx": office.scan_slide_runs, "hwp": hwp.scan_hwp_records, "xlsx": office.scan_sheet_cells}
    for fmt, scan in scans.items():
        scan(listing.where(F.col("route") == fmt)).write.parquet(f"{target}/{DECODER_TABLES[fmt]}.parquet")
    return extract_bucket_corpus(spark, target, f"{target}/result", tables)


def extract_files(spark: SparkSession, root: str, out_root: str | None = None, tables: str = "drop") -> DataFrame:
    """From a folder of raw files to text files in one call; returns a status per file.

    A file that can't be decoded is an error row.
    """
    files = src.scan_binary_files(spark, root).withColumn("fetch_error", F.lit(None).cast("string"))
    return _decode_and_extract(files, out_root or work_dir(spark, "extract-files"), tables)


def extract_raw_files(spark: SparkSession, root: str, out_root: str | None = None, tables: str = "drop") -> DataFrame:
    """From the stored bytes of files (``raw_files``) to text files; returns status and text per file.

    Text files are under ``out_root``/result/text by area, the files that gave none in ``result/rejects``.
    """
    target = out_root or work_dir(spark, "extract-raw-files")
    content = F.col("content")
    files = read_table(spark, root, "raw_files").select(
        "version_id",
        F.col("version_id").alias("object_id"),
        "object_key",
        F.length(content).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        content,
        F.when(content.isNull(), "no content stored").alias("fetch_error"),
    )
    _decode_and_extract(files, target, tables)
    return spark.read.parquet(f"{target}/result/corpus").select("version_id", "object_key", "format", "status", "text")


def extract_bucket_corpus(spark: SparkSession, root: str, out_root: str | None = None, tables: str = "drop") -> DataFrame:
    """The whole extraction job: statuses for every object, text files for the ok ones.

    The corpus is materialised once (Parquet under the work folder) so the text
    sink, the rejects table and the returned statuses all read the same rows.
    ``tables="keep"`` leaves the tables of PDF files in their texts.
    """
    target = out_root or work_dir(spark, "extract")
    corpus = extract_corpus(spark, root, tables)
    corpus.write.parquet(f"{target}/corpus")
    stored = spark.read.parquet(f"{target}/corpus")
    paths = extraction.text_corpus_paths(stored)
    receipts = _write_and_keep_receipts(paths, f"{target}/text", target).select("written_path", F.col("error").alias("write_error"))
    stored.where(F.col("status") != "ok").write.parquet(f"{target}/rejects")
    files = paths.select("object_id", "written_path").join(receipts, "written_path", "left")
    return stored.join(files, "object_id", "left").select(
        "object_id",
        "version_id",
        "object_key",
        "format",
        "status",
        F.when(F.col("write_error").isNull(), F.col("written_path")).alias("written_path"),
        F.coalesce("message", "write_error").alias("message"),
    )


def resume_generation_backlog(spark: SparkSession, root: str, backend: str = "local") -> DataFrame:
    """Lines of current text documents with no successful call yet, so a restart repeats none."""
    lines = text_lines.split_lines(text_lines.text_documents(_listing(spark, root), latest_only=True))
    contexts = text_lines.line_contexts(text_lines.drop_table_lines(lines)).select("version_id", "line_no", "context")
    replies = read_table(spark, root, "model_replies")
    done = replies.where((F.col("backend") == backend) & F.col("error").isNull()).select("version_id", "line_no")
    return contexts.join(done, ["version_id", "line_no"], "left_anti")


def scan_docx_blocks(spark: SparkSession, root: str) -> DataFrame:
    return office.scan_docx_blocks(_listing(spark, root))


def scan_slide_runs(spark: SparkSession, root: str) -> DataFrame:
    return office.scan_slide_runs(_listing(spark, root))


def scan_pdf_elements(spark: SparkSession, root: str) -> DataFrame:
    return pdf.scan_pdf_elements(_listing(spark, root))


def scan_hwp_records(spark: SparkSession, root: str) -> DataFrame:
    return hwp.scan_hwp_records(_listing(spark, root))


def corpus_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Objects, characters and lines of extracted text per format and status."""
    from docmill.operators.monitoring import corpus_text_stats as stats

    return stats(extract_corpus(spark, root))
