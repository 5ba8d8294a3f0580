"""Object catalog, incremental change detection and manifest coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmill.sources.listing import distinct_versions

VERSION_STATE = ("version_id", "object_id", "object_key", "etag", "size_bytes", "modified_at", "listed_at")


def version_state(listing: DataFrame) -> DataFrame:
    """Catalog state: one row per version with the earliest time it was listed."""
    return listing.groupBy("version_id").agg(
        *[F.first(c).alias(c) for c in VERSION_STATE if c not in ("version_id", "listed_at")],
        F.min("listed_at").alias("listed_at"),
    )


def merge_listing(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a listing batch into the version state.

    The state is a set of versions keyed by version_id, so merging is a union
    followed by a per-version aggregate: any order, any batching and repeats
    give the same state.
    """
    incoming = batch.select(*VERSION_STATE)
    if state is not None:
        incoming = state.select(*VERSION_STATE).unionByName(incoming)
    return version_state(incoming)


def catalog_view(state: DataFrame) -> DataFrame:
    """One row per object: its current version plus version count and first sighting."""
    current = F.max_by(
        F.struct("object_key", "version_id", "etag", "size_bytes", "modified_at"),
        F.struct("modified_at", "version_id"),
    )
    return state.groupBy("object_id").agg(
        current.alias("c"),
        F.countDistinct("version_id").alias("n_versions"),
        F.min("listed_at").alias("first_seen"),
    ).select("object_id", "c.object_key", "c.version_id", "c.etag", "c.size_bytes", "c.modified_at", "n_versions", "first_seen")


def upsert_object_catalog(listing: DataFrame, catalog_state: DataFrame | None = None) -> DataFrame:
    return catalog_view(merge_listing(catalog_state, listing))


def changed_objects_since(listing: DataFrame, since: dt.datetime) -> DataFrame:
    """Versions listed after ``since`` that add an object or change its bytes (etag)."""
    versions = distinct_versions(listing, ["object_id", "object_key", "etag", "listed_at"])
    mark = F.lit(since).cast("timestamp")
    before = versions.where(F.col("listed_at") <= mark)
    after = versions.where(F.col("listed_at") > mark)
    seen_etags = before.select("object_id", "etag").distinct()
    known = before.select("object_id").distinct().withColumn("_known", F.lit(True))
    changed = after.join(seen_etags, ["object_id", "etag"], "left_anti").join(known, "object_id", "left")
    return changed.select(
        "version_id",
        "object_id",
        "object_key",
        F.when(F.col("_known"), "updated").otherwise("new").alias("change"),
    )


def manifest_coverage(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per exact key: in bucket, in manifest, manifest rows and distinct citations."""
    bucket = listing.select("object_key").distinct().withColumn("in_bucket", F.lit(True))
    entries = manifest.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_entries"), F.countDistinct("citation").alias("n_citations")
    )
    both = bucket.join(entries, "object_key", "full")
    return both.select(
        "object_key",
        F.coalesce("in_bucket", F.lit(False)).alias("in_bucket"),
        F.col("n_entries").isNotNull().alias("in_manifest"),
        F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
        F.coalesce("n_citations", F.lit(0)).cast("bigint").alias("n_citations"),
    )
