"""Streaming ingest of the bucket listing and running reply statistics.

Sources are folders (or files) of Parquet that grow over time.  Progress and
state live in a checkpoint folder, so a stopped job restarts where it left
off.  Redelivered rows are dropped by streaming de-duplication on their id.

Aggregates run in update mode: every micro-batch appends the new values of
the keys it changed, tagged with the batch id, to a change-log table.  The
current result is the latest row per key.  Appends scale with the change
volume, and a replayed batch writes the same rows again, which the
latest-row read absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.functions.replies import parse_objects
from docmill.sinks.tables import read_if_exists
from docmill.sources.listing import file_listing_rows

LISTING_SCHEMA = (
    "version_id bigint, object_id bigint, bucket string, object_key string, size_bytes bigint, "
    "etag string, content_type string, modified_at timestamp_ntz, listed_at timestamp_ntz, "
    "content binary, fetch_error string"
)
REPLY_SCHEMA = (
    "reply_id bigint, version_id bigint, line_no int, context string, backend string, model string, "
    "domain string, num_questions int, attempt int, requested_at timestamp_ntz, received_at timestamp_ntz, "
    "latency_ms bigint, reply string, error string"
)
LISTING_COLUMNS = ["version_id", "object_id", "object_key", "etag", "size_bytes", "modified_at", "listed_at"]


def _read(spark: SparkSession, schema: str, source: str, glob: str | None) -> DataFrame:
    """A stream of the Parquet files in folder ``source`` (optionally matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _run(query, timeout_s: float | None) -> None:
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def listing_stream_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Append every new object version once to the Parquet table at ``out``.

    Late listings are kept (there is no watermark to drop them).  The file
    sink and the checkpoint together give exactly-once appends across restarts.
    """
    stream = _read(spark, LISTING_SCHEMA, source, glob).select(*LISTING_COLUMNS)
    query = (
        stream.dropDuplicates(["version_id"])
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query, timeout_s)
    return spark.read.parquet(out)


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(path)

    return write


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in changelog.columns if c not in keys and c != "_batch"]
    return changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v")).select(*keys, "_v.*")


def _aggregate_to_changelog(
    agg: DataFrame, keys: list[str], out: str, checkpoint: str, timeout_s: float | None
) -> DataFrame:
    """Run the aggregate to the change log and return the current result."""
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query, timeout_s)
    spark = agg.sparkSession
    changelog = read_if_exists(spark, out)
    if changelog is None:  # nothing has arrived yet
        return spark.createDataFrame([], agg.schema)
    return latest_per_key(changelog, keys)


def reply_stream_pair_counts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Running (version_id, backend) counts of calls, failed calls and parsed pairs."""
    replies = _read(spark, REPLY_SCHEMA, source, glob)
    objects = parse_objects(F.col("reply"))
    pairs = F.when(F.col("error").isNull(), F.coalesce(F.size(objects), F.lit(0))).otherwise(F.lit(0))
    counts = (
        replies.dropDuplicates(["reply_id"])
        .groupBy("version_id", "backend")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
            F.sum(pairs).cast("bigint").alias("pairs"),
        )
    )
    return _aggregate_to_changelog(counts, ["version_id", "backend"], out, checkpoint, timeout_s)


def hourly_reply_volume(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Calls, failures and mean latency per backend and request hour, late rows included.

    No watermark closes an hour, so a reply that arrives days late still
    updates its hour; the per-hour state is a handful of counters.
    """
    replies = _read(spark, REPLY_SCHEMA, source, glob)
    hourly = (
        replies.dropDuplicates(["reply_id"])
        .groupBy("backend", F.window("requested_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
            F.sum("latency_ms").alias("_latency_sum"),
        )
        .select(
            "backend",
            F.col("w.start").alias("window_start"),
            "calls",
            "failed",
            (F.col("_latency_sum") / F.col("calls")).alias("mean_latency_ms"),
        )
    )
    return _aggregate_to_changelog(hourly, ["backend", "window_start"], out, checkpoint, timeout_s)


def file_stream_ingest(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Append files that appeared under ``root`` since the last run, as listing rows with bytes.

    The file source remembers which files it has seen in the checkpoint, so a
    second run picks up only new files.  Like the batch ``binaryFile`` source
    it skips empty files and names starting with '_' or '.'.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    rows = file_listing_rows(reader.load(root), root)
    query = (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query, timeout_s)
    return spark.read.parquet(out)
