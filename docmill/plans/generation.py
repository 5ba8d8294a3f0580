"""Generation jobs: prompts from the corpus, model calls, retries and embeddings.

Replies are written once to a Parquet table and read back, so datasets, audit
and error tables never call a model again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.operators import generation, text_lines
from docmill.operators.prompts import HOSTED_DOMAIN, LOCAL_DOMAIN, NUM_QUESTIONS, render_prompts
from docmill.session import work_dir
from docmill.sources.tables import read_table


def flow_prompts(spark: SparkSession, root: str, flow: str = "local", n: int | None = None) -> DataFrame:
    """Prompts of one flow.

    * ``local``: every line (or the first ``n``), table-like lines dropped,
      context trimmed, domain 'report for policy study'.
    * ``hosted``: the first ``n`` lines (100 by default), raw, domain 'policy'.
    """
    lines = text_lines.split_lines(text_lines.text_documents(read_table(spark, root, "bucket_objects")))
    if flow == "local":
        lines = text_lines.drop_table_lines(text_lines.head_lines(lines, n))
        contexts = text_lines.line_contexts(lines)
        domain = LOCAL_DOMAIN
    elif flow == "hosted":
        contexts = text_lines.head_lines(lines, 100 if n is None else n).withColumn("context", F.col("line"))
        domain = HOSTED_DOMAIN
    else:
        raise ValueError("flow must be 'local' or 'hosted'")
    return render_prompts(contexts.select("version_id", "line_no", "context"), domain, NUM_QUESTIONS)


def generate_model_replies(
    spark: SparkSession,
    root: str,
    factory: Callable[[], object],
    model: str,
    flow: str = "local",
    out: str | None = None,
    partitions: int | None = None,
    concurrency: int = 1,
    n: int | None = None,
) -> DataFrame:
    """Call the model once per prompt and store one reply or error row per call.

    ``n`` limits the run to the first lines of each document, for a trial.
    """
    target = out or work_dir(spark, "replies")
    prompts = flow_prompts(spark, root, flow, n)
    replies = generation.generate_replies(prompts, factory, flow, model, partitions, concurrency)
    replies.write.parquet(target)
    return spark.read.parquet(target)


def retry_failed_calls(
    spark: SparkSession,
    root: str,
    factory: Callable[[], object],
    model: str,
    backend: str = "local",
    max_attempts: int = 3,
    store: str | None = None,
) -> DataFrame:
    """Retry lines of ``backend`` whose recorded calls all failed, up to ``max_attempts``."""
    replies = read_table(spark, root, "model_replies").dropDuplicates(["reply_id"])
    target = store or work_dir(spark, "retried-replies")
    return generation.retry_failed_calls(spark, replies, factory, backend, model, target, max_attempts)


def embed_corpus_lines(
    spark: SparkSession,
    root: str,
    factory: Callable[[], object],
    out: str | None = None,
    partitions: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Embed every raw line of every decodable text file and store vectors with timings.

    ``store`` keeps the model's answers; give it to let a stopped job go on where it was.
    """
    lines = text_lines.split_lines(text_lines.text_documents(read_table(spark, root, "bucket_objects")))
    target = out or work_dir(spark, "vectors")
    generation.embed_lines(lines, factory, store or work_dir(spark, "embedding-calls"), partitions).write.parquet(target)
    return spark.read.parquet(target)
