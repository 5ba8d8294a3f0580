"""JSON Lines in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmill.sinks.snapshots import commit_output


def write_jsonl(records: DataFrame, path: str) -> str:
    """One object per line, keys in column order, NULL as null, UTF-8 without BOM.

    Non-ASCII characters are written as they are.  Returns the folder with the files, which
    becomes the current version of ``path`` in place of an earlier run's output.
    """
    return commit_output(records.sparkSession, path, records.write.option("ignoreNullFields", "false").json, "write JSON Lines")


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines (with or without a leading BOM) into a declared schema."""
    return spark.read.schema(schema).json(path)
