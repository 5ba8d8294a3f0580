"""One file per row, written by the executors that hold the rows.

Files go through ``pyarrow.fs`` so the same code writes to a local folder,
HDFS or an object store.  Each task writes only its own rows; a retried task
rewrites the same paths with the same bytes, so reruns replace files in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

RECEIPTS = "written_path string, n_bytes bigint, error string"


def _safe(rel: str) -> bool:
    parts = rel.split("/")
    return bool(rel) and not rel.startswith("/") and ".." not in parts and "" not in parts[:-1]


def filesystem_of(root: str):
    """(file system, path) of a URI; ``s3a``, Spark's name for S3, is taken as ``s3``."""
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri("s3:" + root[4:] if root.startswith("s3a:") else root)


def _writer(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        made: set[str] = set()
        for batch in batches:
            paths, sizes, errors = [], [], []
            for rel, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = (text or "").encode("utf-8")
                paths.append(rel)
                if rel is None or not _safe(rel):
                    sizes.append(None), errors.append("unsafe output path")
                    continue
                full = f"{base.rstrip('/')}/{rel}"
                parent = full.rsplit("/", 1)[0]
                try:
                    if parent not in made:
                        filesystem.create_dir(parent, recursive=True)
                        made.add(parent)
                    with filesystem.open_output_stream(full) as out:
                        out.write(data)
                    sizes.append(len(data)), errors.append(None)
                except OSError as exc:
                    sizes.append(None), errors.append(str(exc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(sizes, pa.int64()), pa.array(errors, pa.string())],
                names=["written_path", "n_bytes", "error"],
            )

    return write


def write_text_files(rows: DataFrame, root: str) -> DataFrame:
    """Write ``text`` (UTF-8, no BOM) to ``root``/``written_path``; returns receipts.

    Lazy: the files are written when the receipts are computed.
    """
    if not root.startswith(("/", "file:", "hdfs:", "s3:", "s3a:", "gs:", "abfs:", "abfss:", "viewfs:")):
        raise ValueError("root must be an absolute path or URI")
    return rows.select("written_path", "text").mapInArrow(_writer(root), RECEIPTS)
