"""Incremental jobs: merging listings into the object catalog, and change detection.

Both keep their state as committed snapshots (``docmill.sinks.snapshots``):
outputs are written first and the state is committed last, so a job stopped
at any point can be rerun with the same result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.operators import catalog
from docmill.sinks.snapshots import commit_snapshot, read_snapshot


def merge_into_catalog(spark: SparkSession, listing: DataFrame, catalog_path: str) -> DataFrame:
    """Merge a listing batch into the catalog at ``catalog_path`` and return the catalog.

    The stored state is one row per version; the catalog view picks each
    object's current version from it, so a row is replaced only by a newer
    version, and merging the same batch twice changes nothing.
    """
    state = catalog.merge_listing(read_snapshot(spark, catalog_path), listing)
    commit_snapshot(spark, state, catalog_path, note="merge listing")
    return catalog.catalog_view(read_snapshot(spark, catalog_path))


def ingest_changed_objects(
    spark: SparkSession, listing: DataFrame, state_path: str, out_path: str, first_since: dt.datetime
) -> DataFrame:
    """Versions that add or change an object since the last committed high-water mark.

    The changes are written to a new folder under ``out_path`` first; the new mark (the
    greatest ``listed_at`` any run has seen) is committed only afterwards, with the
    folder's name.  A rerun before the commit uses the same mark and finds the same rows.
    """
    marks = read_snapshot(spark, state_path)
    since = first_since if marks is None else marks.first().mark
    changes = catalog.changed_objects_since(listing, since)
    changes_path = f"{out_path}/{uuid.uuid4().hex}"
    changes.write.parquet(changes_path)
    # An older or empty listing never moves the mark back.
    before = F.lit(since).cast(listing.schema["listed_at"].dataType)
    new_mark = listing.agg(F.greatest(F.max("listed_at"), before).alias("mark"))
    commit_snapshot(spark, new_mark, state_path, note=changes_path)
    return spark.read.parquet(changes_path)
