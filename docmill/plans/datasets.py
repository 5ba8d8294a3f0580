"""Dataset jobs: QA and instruction datasets from recorded replies, edited JSONL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmill.operators import replies as ops
from docmill.operators.dataset import exact_split, split_by_content, version_sources

QA_COLUMNS = ["version_id", "line_no", "pair_no", "question", "input", "answer", "source"]
INSTRUCTION_COLUMNS = ["version_id", "line_no", "pair_no", "instruction", "input", "output", "source"]


def qa_records(replies: DataFrame, listing: DataFrame, manifest: DataFrame, backend: str = "local") -> DataFrame:
    """Local-flow records: final reply per line, fuzzy keys, citation."""
    return qa_records_of(ops.final_pairs(replies, backend), listing, manifest)


def qa_records_of(pairs: DataFrame, listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """QA records (fuzzy keys, citation) of final-reply pairs."""
    records = ops.to_qa_records(pairs)
    return records.join(version_sources(listing, manifest), "version_id", "left").select(*QA_COLUMNS)


def split_dataset(records: DataFrame, seed: int = 42) -> DataFrame:
    return exact_split(records, ["version_id", "line_no", "pair_no"], seed).select(
        "version_id", "line_no", "pair_no", "split"
    )


def instruction_records_of(pairs: DataFrame, listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Instruction records (strict keys, citation) of final-reply pairs."""
    records = ops.to_instruction_records(pairs)
    return records.join(version_sources(listing, manifest), "version_id", "left").select(*INSTRUCTION_COLUMNS)


def load_edited_jsonl(spark, root: str, rejects_path: str | None = None) -> DataFrame:
    """Reload edited JSONL lines; quarantined lines are written to a rejects table."""
    from docmill.session import work_dir
    from docmill.sources.jsonl import load_edited_jsonl as load
    from docmill.sources.tables import read_table

    loaded = load(read_table(spark, root, "qa_jsonl_lines"))
    quarantined = loaded.where(F.col("status") == "quarantined").select("file_name", "line_no")
    raw = read_table(spark, root, "qa_jsonl_lines")
    quarantined.join(raw, ["file_name", "line_no"]).write.parquet(
        rejects_path or work_dir(spark, "jsonl-rejects")
    )
    return loaded


def publish_edited_dataset(spark, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Publish ok edited records as split partitions and return what was published."""
    from docmill.session import work_dir
    from docmill.sinks.datasets import publish_splits, read_published
    from docmill.sources.jsonl import load_edited_jsonl as load
    from docmill.sources.jsonl import publishable_records
    from docmill.sources.tables import read_table

    records = publishable_records(load(read_table(spark, root, "qa_jsonl_lines")), seed)
    target = out or work_dir(spark, "edited-dataset")
    publish_splits(records, target)
    return read_published(spark, target, records).select(
        "file_name", "line_no", "layout", "question", "input", "answer", "source", "split"
    )


def split_reloaded_records(spark, root: str, seed: int = 42) -> DataFrame:
    """Split reloaded QA records anew, by their content alone.

    Datasets that were merged, edited or moved between files keep no usable file names and
    line numbers; the sizes are exact all the same, also with many equal records.
    """
    from docmill.sources.jsonl import load_edited_jsonl as load
    from docmill.sources.tables import read_table

    records = load(read_table(spark, root, "qa_jsonl_lines")).where("status = 'ok' AND layout = 'qa'")
    return split_by_content(records.select("question", "input", "answer", "source"), seed)
