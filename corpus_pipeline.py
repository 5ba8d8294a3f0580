"""Turn a raw document table into token ids for training, in five stages.

Each stage takes (spark, docs, root) and returns what it keeps: documents in a known
language, without repeated lines, one of each group of near duplicates, repeated to the wanted
mix, and at last as token ids.  ``root`` is the corpus folder, whose ``labels`` table the
mixing stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.llm import bpe, jobs, language_id, line_dedup, ngram_join, soft_mixing
from docmill.llm.storage import stored

MIN_LANGUAGE_SCORE = 0.4
MIX = {"good": 0.8, "poor": 0.2, "toxic": 0.0}  # shares of all tokens


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters, or whose letters fit no language well.

    A row is named by its id and text, so rows without an id, or that share one, are
    judged on their own.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("version"))
    found = language_id.predict(docs.select(row.alias("row"), "text"), language_id.train_on(docs), id_col="row")
    rejected = found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE))
    return docs.join(rejected, row == rejected["row"], "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that other documents keep, and documents with nothing else."""
    # Other columns travel as one, so none of theirs can be taken for one of the operator's.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("none_"), *others).alias("others"))
    left = line_dedup.drop_repeated_lines(packed).where("n_dropped = 0 OR btrim(text, ' \t\n') <> ''")
    kept = left.select("doc_id", "text", *(F.col(f"others.`{c}`") for c in others))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id are in no group and stay.
    """
    others = ngram_join.join_similar(docs).where("doc_id <> class_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out toxic documents and repeat others until four fifths of the tokens are good.

    Every document that isn't toxic stays at least once.  A row is named by its id and text.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("row")
    named = docs.select(row, "doc_id", "text", F.struct(*docs.columns).alias("doc"))
    labels = jobs.quality_domains(spark.read.parquet(f"{root}/labels.parquet"))
    known = named.select("doc_id", "row").join(labels, "doc_id").select("row", "domain")
    rates = soft_mixing.mix(named.select("row", "text"), known, MIX, id_col="row", repeat=True)
    # Most rows are used once; only the others are looked up.
    changed = rates.where("copies <> 1").select("row", "copies").dropDuplicates(["row"])
    times = F.coalesce("copies", F.lit(1))
    return named.select("row", "doc").join(changed, "row", "left").select("doc", F.explode(F.array_repeat(F.lit(1), times))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    # Stored in between, so that no task needs two Python workers at once.
    encoded = stored(bpe.encode(docs, jobs.byte_bpe()), "encoded")
    return bpe.decode(encoded.withColumn("token_ids", F.col("ids")), jobs.byte_bpe())


STAGES = [
    ("known languages", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("domain mix", mix_domains),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
