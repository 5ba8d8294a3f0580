"""The bucket listing: object versions, their bytes and their latest versions.

Listings are redelivered (identical rows for one ``version_id``), so every
reader here counts a version once.  De-duplication keeps only the columns a
caller asks for, so the file bytes cross a shuffle only when they are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.sinks.files import filesystem_of

LISTING_COLUMNS = (
    "version_id",
    "object_id",
    "object_key",
    "size_bytes",
    "etag",
    "modified_at",
    "listed_at",
    "content",
)


def distinct_versions(listing: DataFrame, columns=LISTING_COLUMNS) -> DataFrame:
    """One row per version_id (rows of one version are identical copies)."""
    cols = list(dict.fromkeys(["version_id", *columns]))
    return listing.select(*cols).dropDuplicates(["version_id"])


def scan_objects(listing: DataFrame) -> DataFrame:
    """Every object version once, with its bytes and whether the fetch succeeded.

    Keys are kept byte for byte; empty files, dotfiles, names starting with
    '_' and top-level keys all appear.
    """
    return distinct_versions(listing).withColumn("fetched", F.col("content").isNotNull())


def latest_versions(listing: DataFrame, columns=LISTING_COLUMNS) -> DataFrame:
    """Listing rows of each object's current version, one per object.

    A single ``max_by`` aggregate per object: redelivered copies are identical,
    so they cannot change the pick, and map-side partial aggregation means a
    task forwards at most one candidate row (and one set of bytes) per object.
    """
    cols = [c for c in dict.fromkeys(["version_id", *columns]) if c != "object_id"]
    pick = F.max_by(F.struct(*cols), F.struct("modified_at", "version_id"))
    return listing.groupBy("object_id").agg(pick.alias("_v")).select("object_id", "_v.*")


def relative_key(path: Column, root: str) -> Column:
    """A file's object key: its path relative to ``root`` (the whole path if outside it)."""
    prefix = root.rstrip("/") + "/"
    plain = F.regexp_replace(path, r"^file:", "")
    return F.when(plain.startswith(prefix), F.substr(plain, F.lit(len(prefix) + 1))).otherwise(plain)


def file_listing_rows(files: DataFrame, root: str) -> DataFrame:
    """Listing rows (ids, key, size, etag, times, bytes) from ``binaryFile`` rows."""
    key = relative_key(F.col("path"), root)
    return files.select(
        F.xxhash64("path", "modificationTime").alias("version_id"),
        F.xxhash64(key).alias("object_id"),
        key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.md5("content").alias("etag"),
        F.col("modificationTime").alias("modified_at"),
        F.current_timestamp().alias("listed_at"),
        F.col("content"),
    )


def scan_binary_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List a folder tree (local, HDFS or object store) as listing rows.

    Uses the ``binaryFile`` source with recursive lookup; ``object_key`` is the
    path relative to ``root``.  Note that this source skips empty files and
    names starting with '_' or '.', which a stored listing keeps; use
    ``fetch_objects`` with a key inventory to keep them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return file_listing_rows(reader.load(root), root)


FETCHED = "object_key string, content binary, fetch_error string"
VALUE_BYTES = 2**31 - 1  # what a single binary value can hold


def _fetcher(root: str):
    import pyarrow as pa

    def fetch(batches):
        from pyarrow import fs as pafs

        filesystem, base = filesystem_of(root)
        for batch in batches:
            for key in batch.column("object_key").to_pylist():
                content = error = None
                try:
                    info = filesystem.get_file_info(f"{base.rstrip('/')}/{key}")
                    if info.type != pafs.FileType.File:
                        raise FileNotFoundError(key)
                    if info.size is not None and info.size > VALUE_BYTES:
                        raise ValueError(f"{info.size} bytes don't fit into one value")
                    with filesystem.open_input_stream(info.path) as fh:
                        content = fh.read()
                except (OSError, ValueError) as exc:
                    error = f"{type(exc).__name__}: {exc}"
                # One object at a time, so a task holds no more than one.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key], pa.string()), pa.array([content], pa.binary()), pa.array([error], pa.string())],
                    names=["object_key", "content", "fetch_error"],
                )

    return fetch


def fetch_objects(keys: DataFrame, root: str) -> DataFrame:
    """Fetch the bytes of listed keys on the executors.

    ``keys`` holds ``object_key`` (relative to ``root``), e.g. from a bucket
    inventory.  Unlike the ``binaryFile`` source this keeps empty files and
    names starting with '_' or '.'; a missing object, or one of 2 GiB or more, gets NULL
    content and a ``fetch_error``, so every listed key is accounted for.
    """
    if not root.startswith(("/", "file:", "hdfs:", "s3:", "s3a:", "gs:", "abfs:", "abfss:", "viewfs:")):
        raise ValueError("root must be an absolute path or URI")
    fetched = keys.select("object_key").distinct().mapInArrow(_fetcher(root), FETCHED)
    return keys.join(fetched, "object_key", "left")
