"""Running a per-file decoder over the listing as an Arrow batch map.

A decoder takes one file's bytes and returns a list of row dicts (without
``version_id``), or raises; an exception becomes one error row for the file,
so one bad file never stops the job.  Only (version_id, content) of the
routed objects crosses into Python, and files are handed over in small
batches so a few large files do not have to sit in memory together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docmill.functions.paths import route_format
from docmill.sources.listing import distinct_versions

Decoder = Callable[[bytes], list[dict]]


def _batches(decoder: Decoder, schema: StructType, max_rows: int):
    arrow_schema = to_arrow_schema(schema)
    names = schema.fieldNames()

    def emit(rows):
        return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for batch in batches:
            for vid, content in zip(batch.column("version_id").to_pylist(), batch.column("content").to_pylist()):
                try:
                    rows = decoder(content)
                except Exception as exc:  # a corrupt file becomes one error row
                    rows = [{"error": f"{type(exc).__name__}: {exc}"}]
                for row in rows:
                    full = {name: None for name in names}
                    full.update(row)
                    full["version_id"] = vid
                    out.append(full)
                if len(out) >= max_rows:
                    yield emit(out)
                    out = []
        if out:
            yield emit(out)

    return run


def decode_objects(listing: DataFrame, fmt: str, decoder: Decoder, schema: str, max_rows: int = 10000) -> DataFrame:
    """Rows of ``schema`` for every fetched version whose key routes to ``fmt``."""
    struct = StructType.fromDDL(schema)
    routed = listing.where((route_format(F.col("object_key")) == fmt) & F.col("content").isNotNull())
    versions = distinct_versions(routed, ["content"]).select("version_id", "content")
    return versions.mapInArrow(_batches(decoder, struct, max_rows), struct)
