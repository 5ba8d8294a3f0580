"""Exact duplicates through an extendible-hash index of texts on shared files.

Texts are equal when their bytes are, after an optional normalisation.  The index has one
entry per distinct hash, in buckets that each cover a range of hash prefixes.  The
directory doubles until no prefix is overfull, and only overfull buckets split.  One task
owns a bucket.  Hashes with several rows are chains: their texts are compared byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmill.llm.storage import stored
from docmill.session import work_dir

BUCKET_KEYS = 50_000  # distinct hashes a bucket holds before it splits
WIDEST = 6  # a bucket covers at most 2**WIDEST prefixes
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone."""
    return F.translate(text, UPPER, LOWER)


def prefix(key: str, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - depth) if depth else F.lit(0).cast("bigint")


def directory(keys: DataFrame, capacity: int) -> tuple[int, DataFrame]:
    """Depth of the directory, and a table of its prefixes with the bucket that holds each.

    The directory doubles until no prefix is overfull.  Prefixes with a common beginning
    share a bucket while they fit together; a bucket is named by the first it covers.
    ``keys`` holds distinct hashes, so equal texts can't overfill a prefix however many
    there are.  The driver sees only the total and the largest count.
    """
    total, depth = keys.count(), 0
    while capacity * 2**depth < 16 * total:
        depth += 1
    while True:
        counts = stored(keys.groupBy(prefix("key", depth).alias("prefix")).agg(F.count("*").alias("n")), "prefix-counts")
        if (counts.agg(F.max("n")).first()[0] or 0) <= capacity or depth >= 40:
            break
        depth += 1

    widest = min(depth, WIDEST)
    near = counts.groupBy(F.shiftright("prefix", widest)).agg(F.collect_list(F.struct("prefix", "n")).alias("near"))

    def bucket(own: Column) -> Column:
        def together(bits: int) -> Column:
            first = F.shiftright(own, bits)
            return F.aggregate("near", F.lit(0).cast("bigint"), lambda n, x: n + F.when(F.shiftright(x["prefix"], bits) == first, x["n"]).otherwise(0))

        fitting = (F.when(together(bits) <= capacity, F.shiftleft(F.shiftright(own, bits), bits)) for bits in range(widest, 0, -1))
        return F.coalesce(*fitting, own)

    placed = near.select(F.explode(F.transform("near", lambda x: F.struct(x["prefix"].alias("prefix"), bucket(x["prefix"]).alias("bucket")))).alias("at"))
    return depth, placed.select("at.*")


def build_index(rows: DataFrame, entries: DataFrame, path: str, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Write the index of ``rows`` (id, text) under ``path`` and return it.

    ``entries`` has the id, ``key`` (64-bit hash) and ``sha`` (SHA-256) of each row.
    The index has one row per distinct text: bucket, key, sha, keep_id, size.
    """
    heads = stored(entries.groupBy("key").agg(F.min("sha").alias("sha"), F.max("id").alias("keep_id"), F.count("*").alias("size")), "text-heads")
    depth, buckets = directory(heads, capacity)

    # Only rows of chains are read again.  Equal texts meet in the aggregate's key and
    # merge before the shuffle, so a text with very many copies travels as a few rows.
    several = heads.where("size > 1").select("key")
    chained = entries.join(several, "key", "left_semi").select("id").distinct()
    texts = rows.join(chained.withColumnRenamed("id", "chained"), F.col("id").eqNullSafe(F.col("chained")), "left_semi")
    compared = texts.groupBy(F.xxhash64("text").alias("key"), "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
    # Rows that share an id with a chain's row, or have none either, came along.
    chains = compared.join(several, "key", "left_semi").select("key", F.sha2(F.col("text").cast("binary"), 256).alias("sha"), "keep_id", "size")

    placed = heads.where("size = 1").unionByName(chains).withColumn("prefix", prefix("key", depth))
    owned = placed.join(stored(buckets, "directory"), "prefix").drop("prefix")
    owned.repartition("bucket").sortWithinPartitions("bucket", "key").write.parquet(path)
    return rows.sparkSession.read.schema(owned.schema).parquet(path)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", normalise=ascii_lower, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Group equal texts; the row with the largest id stays.

    Returns one row per input row: ``id_col``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).  NULL counts
    as the empty text.  A row without an id stays only if its whole group has none.
    Of rows that repeat an id each is listed, and all those with the largest id are kept.
    Other columns are not returned.
    """
    text = normalise(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    entries = stored(rows.select("id", F.xxhash64("text").alias("key"), F.sha2(F.col("text").cast("binary"), 256).alias("sha")), "text-hashes")
    index = build_index(rows, entries, work_dir(docs.sparkSession, "text-index"), capacity)
    found = entries.join(index, ["key", "sha"])
    return found.select(F.col("id").alias(id_col), "keep_id", F.col("size").alias("group_size"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))
