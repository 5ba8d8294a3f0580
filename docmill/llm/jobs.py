"""Jobs over a corpus folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.llm import bpe, chat_format, exact_dedup, importance, language_id, line_dedup, metric_search, ngram_join, secret_scan, soft_mixing, source_audit, token_shards, url_filter
from docmill.llm.storage import stored
from docmill.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def byte_bpe() -> str:
    """The tokenizer file all jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_shard_positions(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token-id shards and read every document back by its key.

    Per document: where its ids start, how many there are (end id included), and
    their checksum.
    """
    docs, out = _table(spark, root, "documents"), work_dir(spark, "token-shards")
    token_shards.write_shards(docs, out, byte_bpe())
    found = token_shards.read_documents(spark, out, docs.select("doc_id"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    encoded = bpe.encode(_table(spark, root, "documents"), byte_bpe())
    digests = encoded.select("doc_id", "n_tokens", "ids", F.sha2("ids", 256).alias("ids_sha256"))
    decoded = bpe.decode(stored(digests, "round-trip-ids"), byte_bpe())  # one Python worker a task at a time
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that three or more documents hold; counts and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the common kinds, and all places."""
    found = secret_scan.scan(_table(spark, root, "documents"))
    common = ["assign", "access", "hex"]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(common))
    return found.select(
        "doc_id",
        *map(count, common),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents, capitals aside, and the one that stays of each."""
    return exact_dedup.find_copies(_table(spark, root, "documents"))


URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by url rules and the verdicts on its aliases."""
    return url_filter.judge(_table(spark, root, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth of them."""
    vectors = _table(spark, root, "embeddings")
    return metric_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = language_id.train_on(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` (good, poor or toxic) of labelled documents."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that four fifths of all tokens are of good quality."""
    labels = quality_domains(_table(spark, root, "labels"))
    return soft_mixing.mix(_table(spark, root, "documents"), labels, {"good": 0.8, "poor": 0.17, "toxic": 0.03})


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share four fifths of their five-word passages, as classes."""
    return ngram_join.join_similar(_table(spark, root, "documents"))


def resembling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a twentieth of the corpus, preferring documents that look like the benchmark."""
    return importance.draw_like(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and which words set each one off."""
    return source_audit.audit_sources(_table(spark, root, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, store them, and read turns and learned texts back from the output."""
    written = stored(chat_format.format_chats(turns), "chats")
    read = written.select("conv_id", "text", chat_format.read_turns(F.col("text")).alias("turns"), F.array_join(chat_format.learned_texts(F.col("text"), F.col("loss_spans")), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
