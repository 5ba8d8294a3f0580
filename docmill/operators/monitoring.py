"""Reports over the replies table: outcomes, yield, latency and distinct contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmill.operators.replies import distinct_replies, select_final_reply, with_parsed
from docmill.sources.listing import distinct_versions


def reply_outcome_summary(replies: DataFrame) -> DataFrame:
    """Per (backend, model): calls, failures, unusable and empty replies, pairs, lines."""
    parsed = with_parsed(
        distinct_replies(replies, ["backend", "model", "version_id", "line_no", "reply", "error"])
    ).withColumn("_pairs", F.when(F.col("parse_ok"), F.size("objects")).otherwise(F.lit(0)))
    failed = F.col("error").isNotNull()
    line = F.struct("version_id", "line_no")
    return parsed.groupBy("backend", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(failed, 1)).alias("failed_calls"),
        F.count(F.when(~failed & ~F.col("parse_ok"), 1)).alias("unparseable"),
        F.count(F.when(F.col("parse_ok") & (F.col("_pairs") == 0), 1)).alias("empty"),
        F.sum("_pairs").cast("bigint").alias("pairs"),
        F.countDistinct(line).alias("lines"),
        F.countDistinct(F.when(F.col("_pairs") > 0, line)).alias("lines_with_pairs"),
    ).withColumn("fail_rate", F.col("failed_calls") / F.col("calls"))


def qa_yield_per_document(replies: DataFrame, listing: DataFrame, backend: str = "local") -> DataFrame:
    """Per document: lines sent, lines answered with a parseable final reply, pairs."""
    rows = replies.where(F.col("backend") == backend)
    called = rows.groupBy("version_id").agg(F.countDistinct("line_no").alias("lines_called"))
    final = with_parsed(
        select_final_reply(rows, by=("version_id", "line_no")).withColumn("error", F.lit(None).cast("string"))
    )
    answered = final.where("parse_ok").groupBy("version_id").agg(
        F.count(F.lit(1)).alias("lines_answered"), F.sum(F.size("objects")).cast("bigint").alias("pairs")
    )
    keys = distinct_versions(listing, ["object_key"])
    out = called.join(answered, "version_id", "left").join(keys, "version_id", "left")
    n = F.coalesce("lines_answered", F.lit(0)).cast("bigint")
    return out.select(
        "version_id",
        "object_key",
        "lines_called",
        n.alias("lines_answered"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.when(n > 0, F.col("pairs") / n).alias("pairs_per_line"),
    )


def reply_latency_quantiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 latency per (backend, model); rank error at most 1/accuracy."""
    calls = distinct_replies(replies, ["backend", "model", "latency_ms"])
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return calls.groupBy("backend", "model").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "backend",
        "model",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def distinct_context_estimate(replies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct contexts per backend (1% relative std. error)."""
    return replies.groupBy("backend").agg(
        F.approx_count_distinct("context", rsd).cast("bigint").alias("approx_contexts"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def qa_pairs_per_source(records: DataFrame) -> DataFrame:
    """Dataset composition: documents, lines and QA pairs per citation (NULL: uncited)."""
    return records.groupBy("source").agg(
        F.countDistinct("version_id").alias("n_documents"),
        F.countDistinct("version_id", "line_no").alias("n_lines"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def corpus_text_stats(corpus: DataFrame) -> DataFrame:
    """Per format and status: objects, extracted characters and lines of the text corpus."""
    text = F.coalesce("text", F.lit(""))
    lines = F.size(F.regexp_extract_all(text, F.lit(r"[^\n]*\n|[^\n]+"), 0))
    return corpus.groupBy("format", "status").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum(F.length(text)).cast("bigint").alias("n_chars"),
        F.sum(lines).cast("bigint").alias("n_lines"),
    )
