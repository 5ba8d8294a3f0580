"""Model calls as Spark jobs: replies, retries and embeddings.

Calls run in Arrow batch maps on the executors; ``partitions`` sets how many
run at once.  Model calls are not idempotent in cost, so callers write the
result once and derive everything else from the stored table.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.operators.calls import VECTORS, call_id, embedding_requests, keep_calls
from docmill.operators.prompts import prompt_expr
from docmill.sinks.tables import append_new

CALLS = (
    "version_id bigint, line_no int, attempt int, context string, domain string, num_questions int, "
    "requested_at timestamp_ntz, received_at timestamp_ntz, latency_ms bigint, reply string, error string"
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _timed_call(backend, prompt: str):
    start, t0 = _now(), time.perf_counter()
    ((reply, error),) = backend.complete([prompt])
    return start, _now(), int((time.perf_counter() - t0) * 1000), reply, error


def _chat_batches(factory: Callable[[], object], concurrency: int = 1):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from concurrent.futures import ThreadPoolExecutor

        backend = factory()
        pool = ThreadPoolExecutor(max_workers=concurrency) if concurrency > 1 else None
        try:
            for batch in batches:
                cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
                if pool is None:
                    results = [_timed_call(backend, p) for p in cols["prompt"]]
                else:
                    results = list(pool.map(lambda p: _timed_call(backend, p), cols["prompt"]))
                requested, received, latency, reply, error = (list(x) for x in zip(*results)) if results else ([],) * 5
                yield pa.RecordBatch.from_pydict(
                    {
                        "version_id": pa.array(cols["version_id"], pa.int64()),
                        "line_no": pa.array(cols["line_no"], pa.int32()),
                        "attempt": pa.array(cols["attempt"], pa.int32()),
                        "context": pa.array(cols["context"], pa.string()),
                        "domain": pa.array(cols["domain"], pa.string()),
                        "num_questions": pa.array(cols["num_questions"], pa.int32()),
                        "requested_at": pa.array(requested, pa.timestamp("us")),
                        "received_at": pa.array(received, pa.timestamp("us")),
                        "latency_ms": pa.array(latency, pa.int64()),
                        "reply": pa.array(reply, pa.string()),
                        "error": pa.array(error, pa.string()),
                    }
                )
        finally:
            if pool is not None:
                pool.shutdown()

    return run


def call_tasks(spark: SparkSession) -> int:
    """Tasks for model calls unless told otherwise: a few for each core of the cluster."""
    return 4 * spark.sparkContext.defaultParallelism


def generate_replies(
    prompts: DataFrame,
    factory: Callable[[], object],
    backend: str,
    model: str,
    partitions: int | None = None,
    concurrency: int = 1,
) -> DataFrame:
    """One reply or error row per prompt row (version_id, line_no, context, domain, num_questions, prompt[, attempt]).

    ``partitions`` spreads the calls over that many tasks (default: ``call_tasks``); ``concurrency``
    keeps that many calls in flight per task (the backend must be
    thread-safe; the HTTP backends are).  ``reply_id`` is a hash of
    (version_id, line_no, backend, attempt), so a retried task reproduces the
    same ids.
    """
    if "attempt" not in prompts.columns:
        prompts = prompts.withColumn("attempt", F.lit(1))
    calls_in = prompts.select(
        "version_id",
        "line_no",
        F.col("attempt").cast("int").alias("attempt"),
        "context",
        "domain",
        F.col("num_questions").cast("int").alias("num_questions"),
        "prompt",
    )
    # Prompts are small, calls are slow: without this adaptive execution puts them in one task.
    calls_in = calls_in.repartition(partitions or call_tasks(prompts.sparkSession), "version_id", "line_no")
    calls = calls_in.mapInArrow(_chat_batches(factory, concurrency), CALLS)
    return calls.select(
        F.xxhash64("version_id", "line_no", F.lit(backend), "attempt").alias("reply_id"),
        "version_id",
        "line_no",
        "context",
        F.lit(backend).alias("backend"),
        F.lit(model).alias("model"),
        "domain",
        "num_questions",
        "attempt",
        "requested_at",
        "received_at",
        "latency_ms",
        "reply",
        "error",
    )


def pending_retries(replies: DataFrame, max_attempts: int) -> DataFrame:
    """Lines of one backend with no successful call whose last attempt is below the limit."""
    state = replies.groupBy("version_id", "line_no").agg(
        F.max(F.col("error").isNull()).alias("_ok"),
        F.max("attempt").alias("_last"),
        F.max_by(F.struct("context", "domain", "num_questions"), "attempt").alias("_c"),
    )
    return state.where(~F.col("_ok") & (F.col("_last") < max_attempts)).select(
        "version_id", "line_no", (F.col("_last") + 1).alias("attempt"), "_c.*"
    )


def retry_failed_calls(
    spark: SparkSession,
    replies: DataFrame,
    factory: Callable[[], object],
    backend: str,
    model: str,
    store: str,
    max_attempts: int = 3,
    language: str = "Korean",
) -> DataFrame:
    """Call again, round after round, for lines whose calls all failed.

    Each round's replies are appended to the Parquet table at ``store`` before
    the next round reads it, which cuts the lineage and keeps every call
    recorded exactly once even if the job is restarted.
    """
    own = replies.where(F.col("backend") == backend)
    # A restart finds the replies of earlier rounds in the store and keeps them.
    append_new(own, store, ["reply_id"])
    for _ in range(max_attempts):
        current = spark.read.parquet(store)
        todo = pending_retries(current, max_attempts)
        todo = todo.withColumn("prompt", prompt_expr(F.col("context"), F.col("domain"), F.col("num_questions"), language))
        if todo.isEmpty():
            break
        generate_replies(todo, factory, backend, model).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def embed_lines(lines: DataFrame, factory: Callable[[], object], store: str, partitions: int | None = None) -> DataFrame:
    """Embed every raw line; the vector, seconds taken and error are kept per line.

    Equal lines are sent once, and lines of similar length share a request, whose seconds
    are divided among them.  Answers are saved in ``store`` as they come in; a job that
    starts again with the same store sends only what is missing.
    """
    rows = lines.select("version_id", "line_no", call_id(F.col("line")).alias("call_id"))
    texts = lines.where(F.col("line").isNotNull()).select(F.col("line").alias("text"))
    vectors = keep_calls(texts, embedding_requests(factory), store, VECTORS, partitions)
    return rows.join(vectors, "call_id", "left").select("version_id", "line_no", "embedding", F.col("seconds").alias("elapsed_s"), "error")
