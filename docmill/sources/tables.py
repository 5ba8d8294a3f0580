"""Reading the corpus tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a corpus folder: the bucket listing with bytes, the rows each
# document decoder emits, recorded model replies, the citation manifest and
# hand-edited JSONL lines.
CORPUS_TABLES = (
    "bucket_objects",
    "pdf_elements",
    "docx_blocks",
    "slide_runs",
    "hwp_records",
    "sheet_cells",
    "model_replies",
    "source_manifest",
    "qa_jsonl_lines",
    "raw_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class Corpus:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in CORPUS_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
