"""Draw the documents that look most like a target collection: importance resampling.

Texts are described by hashed counts of their runs of one to three words.  A document's weight
is the sum over its runs of how much more common each run's bucket is in the target than in
all documents; noise from a hash of the id turns the best scores into a random draw in
proportion to the weights.

Documents share many lines, so runs are counted per distinct line: newlines cut texts into lines, the
runs within a line are hashed once however often the line occurs, and its counts are
multiplied by its occurrences.  Runs that cross a line end are kept with their document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from docmill.llm.storage import numbered, stored
from docmill.llm.words import packed, slices

BUCKETS = 10_000
LONGEST = 3  # words in a run

# Words are runs of ASCII letters, in lower case, digits and all characters beyond ASCII: other bytes become spaces.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def hashed_runs(words: list[bytes], counted: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of runs of words, and the word each begins with.

    ``counted(n)`` tells for each word but the last ``n`` whether the run from it over ``n``
    more words counts.
    """
    spaced, sums = [b" " + w for w in words], list(map(crc32, words))
    buckets, first = [], []
    for more in range(LONGEST):
        if more:  # a checksum goes on where the one of the shorter run ended
            sums = list(map(crc32, spaced[more:], sums))
        at = np.flatnonzero(counted(more))
        buckets.append(np.array(sums, np.int64)[at] % BUCKETS)
        first.append(at)
    return np.concatenate(buckets), np.concatenate(first)


def _pairs(values: np.ndarray, more: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value, and the one ``more`` places on."""
    return values[: max(0, len(values) - more)], values[more:]


def _by_owner(buckets: np.ndarray, owner: np.ndarray, owners: int) -> pa.Array:
    """The buckets of each owner as unsigned 16-bit integers."""
    order = np.argsort(owner, kind="stable")
    return packed(buckets[order].astype("<u2"), np.bincount(owner, minlength=owners)).cast(pa.binary())


def line_runs(lines: list[bytes]) -> pa.Array:
    """Buckets of all runs within each line."""
    words = [line.translate(_LETTERS).split() for line in lines]
    line = np.repeat(np.arange(len(lines)), [len(w) for w in words])

    def inside(more: int) -> np.ndarray:
        here, there = _pairs(line, more)
        return here == there

    buckets, first = hashed_runs([w for found in words for w in found], inside)
    return _by_owner(buckets, line[first], len(lines))


def crossing_runs(texts: list[list[list[bytes]]]) -> pa.Array:
    """Buckets of all runs of each text that cross a line end; texts are lists of lines of words."""
    words, text, line, place, at, n = [], [], [], [], 0, 0
    for number, lines in enumerate(texts):
        for found in lines:
            # Only the words next to a line end can be in such a run.
            for p in range(len(found)) if len(found) < 2 * LONGEST else (*range(LONGEST - 1), *range(len(found) - LONGEST + 1, len(found))):
                words.append(found[p])
                text.append(number)
                line.append(n)
                place.append(at + p)
            at, n = at + len(found), n + 1
    text, line, place = (np.array(x, np.int64) for x in (text, line, place))

    def across(more: int) -> np.ndarray:
        (a, b), (c, d), (e, f) = _pairs(text, more), _pairs(line, more), _pairs(place, more)
        return (a == b) & (c != d) & (f - e == more)

    buckets, first = hashed_runs(words, across)
    return _by_owner(buckets, text[first], len(texts))


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            lines = [(t or b"").split(b"\n") for t in texts]
            words = [[line.translate(_LETTERS).split() for line in text] for text in lines]
            keys = [[xxh3_128_digest(line) for line, found in zip(*both) if found] for both in zip(lines, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.array([sum(map(len, w)) for w in words], pa.int64()), pa.array(keys, pa.list_(pa.binary())), crossing_runs(words)],
                names=["id", "n_words", "lines", "runs"],
            )


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, lines in slices(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(map(xxh3_128_digest, lines)), batch.column(1).slice(start, len(lines)), line_runs(lines)], names=["line", "times", "runs"])


def hash_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of all texts of ``docs`` (id, text): those of each document, and of each distinct line."""
    texts = docs.select("id", F.col("text").cast("binary")).mapInArrow(_read_texts, f"id {docs.schema['id'].dataType.simpleString()}, n_words bigint, lines array<binary>, runs binary")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").groupBy("line").agg(F.count("*").alias("times"))
    hashed = lines.select(F.col("line").cast("binary"), "times").mapInArrow(_read_lines, "line binary, times bigint, runs binary")
    return stored(texts.withColumn("row", F.monotonically_increasing_id()), "text-runs"), stored(hashed, "line-runs")


def bucket_totals(texts: DataFrame, lines: DataFrame) -> np.ndarray:
    """How many runs fall into each bucket, over all documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            runs = [np.frombuffer(r.as_buffer(), "<u2") for r in batch.column(1)]
            times = np.repeat(batch.column(0).to_numpy(), [len(r) for r in runs])
            np.add.at(totals, np.concatenate([*runs, np.empty(0, np.uint16)]), times)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], names=["bucket", "n"])

    every = texts.select(F.lit(1).cast("bigint").alias("times"), "runs").union(lines.select("times", "runs"))
    rows = every.mapInArrow(add, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(BUCKETS, np.int64)
    totals[[r.bucket for r in rows]] = [r.n for r in rows]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    every_source, every_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1.0) * every_source / ((s + 1.0) * every_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigh(df: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``runs`` by the sum of their gains, ``weight``."""
    others = [c for c in df.columns if c != "runs"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(r.as_buffer(), "<u2")].sum()) for r in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(weights, pa.int64())], names=[*others, "weight"])

    kinds = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in others)
    return df.select(*others, "runs").mapInArrow(work, f"{kinds}, weight bigint")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that look like ``target``.

    Returns one row per document: ``id_col``, ``n_features`` (its runs of one to three words),
    ``weight``, ``score`` (weight plus noise) and ``rank``: 1 for the best score among documents
    of at least ``least_words`` words, NULL if it wasn't drawn.  Equal scores go by the smaller
    id.  ``target`` needs ``text_col`` only.  NULL texts have no words.  Rows that repeat an id
    are weighed on their own and share their noise; those without one take part as well.
    Other columns are not returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts, lines = hash_texts(rows)
    wanted = bucket_totals(*hash_texts(target.select(F.lit(0).alias("id"), F.col(text_col).cast("string").alias("text"))))
    gains = bucket_gains(bucket_totals(texts, lines), wanted)

    # Both sides are stored, so a line that very many documents hold can be split among tasks.
    by_line = stored(_weigh(lines.select("line", "runs"), gains), "line-weights")
    held = stored(texts.select("row", F.explode("lines").alias("line")), "held-lines")
    sums = held.join(by_line, "line").groupBy("row").agg(F.sum("weight").alias("in_lines"))
    whole = _weigh(texts.select("row", "id", "n_words", "runs"), gains).join(sums, "row", "left")

    n = F.col("n_words")
    features = sum((F.greatest(n - more, F.lit(0)) for more in range(1, LONGEST)), n)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0**32)))
    weight = F.col("weight") + F.coalesce("in_lines", F.lit(0))
    scored = whole.select("id", features.alias("n_features"), weight.alias("weight"), (weight + noise).alias("score"), (n >= least_words).alias("fit"))
    ranked = numbered(scored, "scores", F.desc("fit"), F.desc("score"), "id")
    drawn = percent * ranked.where("fit").count() // 100
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))
