"""Streaming jobs run over a corpus folder, with state kept under the work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmill.session import work_dir
from docmill.streaming import jobs


def _paths(spark: SparkSession, name: str, state: str | None) -> tuple[str, str]:
    base = state or work_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def _table(root: str, name: str) -> str:
    """A table's path as a pattern, which covers a single file and a folder of part files."""
    return f"{root}/{name}.parque[t]"


def listing_stream_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "listing-stream", state)
    return jobs.listing_stream_ingest(spark, _table(root, "bucket_objects"), out, checkpoint)


def reply_stream_pair_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "reply-counts", state)
    return jobs.reply_stream_pair_counts(spark, _table(root, "model_replies"), out, checkpoint)


def hourly_reply_volume(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "hourly-replies", state)
    return jobs.hourly_reply_volume(spark, _table(root, "model_replies"), out, checkpoint)
