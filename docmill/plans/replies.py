"""Jobs over the recorded replies: parsing, records, logs, reports and datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.operators import monitoring
from docmill.operators import replies as ops
from docmill.operators.dataset import exact_split
from docmill.plans import datasets
from docmill.session import work_dir
from docmill.sinks.tables import append_new
from docmill.sources.tables import read_table


def _replies(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replies stored at ``path``, or else the folder's recorded ones."""
    return spark.read.parquet(path) if path else read_table(spark, root, "model_replies")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once; the log tables and the caller then read the same rows."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def parse_responses(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_responses(_replies(spark, root)).select("reply_id", "version_id", "line_no", "pair_no", "entries")


def to_qa_records(spark: SparkSession, root: str) -> DataFrame:
    return ops.to_qa_records(ops.parse_responses(_replies(spark, root))).select(
        "reply_id", "pair_no", "question", "input", "answer"
    )


def to_instruction_records(spark: SparkSession, root: str) -> DataFrame:
    return ops.to_instruction_records(ops.parse_responses(_replies(spark, root))).select(
        "reply_id", "pair_no", "instruction", "input", "output"
    )


def instruction_layout_rejects(spark: SparkSession, root: str, errors_path: str | None = None) -> DataFrame:
    """Strict-layout rejects; they are appended to the generation error table."""
    rejects = _stored(ops.instruction_layout_rejects(ops.parse_responses(_replies(spark, root))), "layout-rejects")
    append_new(ops.layout_reject_errors(rejects), errors_path or work_dir(spark, "generation-errors"), ["reply_id", "stage", "message"])
    return rejects.select("reply_id", "version_id", "line_no", "pair_no", "keys")


def select_final_reply(spark: SparkSession, root: str) -> DataFrame:
    return ops.select_final_reply(_replies(spark, root)).select(
        "version_id", "line_no", "backend", "reply_id", "attempt", "attempts", "reply", "received_at"
    )


def generation_audit(spark: SparkSession, root: str, audit_path: str | None = None) -> DataFrame:
    """Audit rows, appended to the audit table without duplicating earlier runs."""
    audit = _stored(ops.generation_audit(_replies(spark, root)), "audit-rows")
    append_new(audit, audit_path or work_dir(spark, "generation-audit"), ["reply_id", "pair_no"])
    return audit


def generation_errors(spark: SparkSession, root: str, errors_path: str | None = None) -> DataFrame:
    errors = _stored(ops.generation_errors(_replies(spark, root)), "error-rows")
    append_new(errors, errors_path or work_dir(spark, "generation-errors"), ["reply_id", "stage", "message"])
    return errors


def reply_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.reply_outcome_summary(_replies(spark, root))


def qa_yield_per_document(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.qa_yield_per_document(_replies(spark, root), read_table(spark, root, "bucket_objects"))


def reply_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.reply_latency_quantiles(_replies(spark, root))


def distinct_context_estimate(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.distinct_context_estimate(_replies(spark, root))


def _inputs(spark: SparkSession, root: str, replies_path: str | None = None):
    return _replies(spark, root, replies_path), read_table(spark, root, "bucket_objects"), read_table(spark, root, "source_manifest")


def build_qa_dataset(spark: SparkSession, root: str, out: str | None = None, seed: int = 42, replies_path: str | None = None) -> DataFrame:
    """Read the replies once, write the dataset as train/valid/test partitions, log bad replies.

    ``replies_path`` names stored replies, such as those a generation job wrote.
    """
    from docmill.sinks.datasets import publish_splits, read_published

    replies, listing, manifest = _inputs(spark, root, replies_path)
    target = out or work_dir(spark, "qa-dataset")
    # Read and parse the local flow's replies once; the stored parse feeds both
    # the dataset (final reply per line) and the error log (every reply), and
    # stays consistent even if the source keeps growing.
    staged = work_dir(spark, "staged")
    snapshot = f"{staged}/parsed_replies"
    ops.parsed_replies(replies.where(F.col("backend") == "local")).write.parquet(snapshot)
    parsed = spark.read.parquet(snapshot)
    # The split counts and ranks records in two passes, so records are stored first.
    records = datasets.qa_records_of(ops.final_pairs_of(parsed), listing, manifest)
    records.write.parquet(f"{staged}/records")
    dataset = exact_split(spark.read.parquet(f"{staged}/records"), ["version_id", "line_no", "pair_no"], seed)
    publish_splits(dataset, f"{target}/dataset")
    append_new(ops.errors_of(parsed), f"{target}/generation_errors", ["reply_id", "stage", "message"])
    return read_published(spark, f"{target}/dataset", dataset.select(*datasets.QA_COLUMNS, "split"))


def split_dataset(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    replies, listing, manifest = _inputs(spark, root)
    # The split counts and ranks records in two passes, so they are stored first.
    return datasets.split_dataset(_stored(datasets.qa_records(replies, listing, manifest), "qa-records"), seed)


def write_qa_jsonl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the QA records as JSON Lines and return what reading them back gives."""
    from docmill.sinks.jsonl import read_jsonl, write_jsonl

    replies, listing, manifest = _inputs(spark, root)
    records = datasets.qa_records(replies, listing, manifest).select("question", "input", "answer", "source")
    target = out or work_dir(spark, "qa-jsonl")
    return read_jsonl(spark, write_jsonl(records, target), "question string, input string, answer string, source string")


def build_instruction_dataset(spark: SparkSession, root: str, out: str | None = None, replies_path: str | None = None) -> DataFrame:
    """Hosted-flow dataset: JSONL written in key order, all rows published as train.

    The hosted replies of each document's first 100 lines are read once into a
    snapshot; records are stored once and both sinks read them.  ``replies_path``: see
    ``build_qa_dataset``.
    """
    from docmill.sinks.datasets import publish_splits, read_published
    from docmill.sinks.jsonl import write_jsonl

    replies, listing, manifest = _inputs(spark, root, replies_path)
    target = out or work_dir(spark, "instruction-dataset")
    staged = work_dir(spark, "staged")
    snapshot = f"{staged}/parsed_replies"
    hosted = replies.where((F.col("backend") == "hosted") & (F.col("line_no") < 100))
    ops.parsed_replies(hosted).write.parquet(snapshot)
    parsed = spark.read.parquet(snapshot)
    ops.final_pairs_of(parsed).write.parquet(f"{staged}/pairs")
    pairs = spark.read.parquet(f"{staged}/pairs")
    records_path = f"{staged}/records"
    datasets.instruction_records_of(pairs, listing, manifest).write.parquet(records_path)
    records = spark.read.parquet(records_path)
    write_jsonl(records.select("instruction", "input", "output", "source"), f"{target}/jsonl")
    published = records.withColumn("split", F.lit("train"))
    publish_splits(published, f"{target}/dataset")
    rejects = ops.instruction_layout_rejects(pairs).withColumn("backend", F.lit("hosted"))
    errors = ops.errors_of(parsed).unionByName(ops.layout_reject_errors(rejects))
    append_new(errors, f"{target}/generation_errors", ["reply_id", "stage", "message"])
    return read_published(spark, f"{target}/dataset", published).select(*datasets.INSTRUCTION_COLUMNS)


def qa_pairs_per_source(spark: SparkSession, root: str) -> DataFrame:
    """How many documents, lines and QA pairs each citation contributes to the local-flow dataset."""
    replies, listing, manifest = _inputs(spark, root)
    return monitoring.qa_pairs_per_source(datasets.qa_records(replies, listing, manifest))
