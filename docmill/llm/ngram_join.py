"""Join texts whose word n-grams overlap: banded MinHash with exact verification.

Every text gets a signature of minimum hashes for each of ``TREES`` tries.  Two texts are
compared if their signatures share a prefix in any trie.  Its length is the same for all
texts: the longest that finds a pair right at the threshold with ``RECALL``.  The n-grams
of each pair found are then compared in full, so reported links are exact.

Equal texts are joined first and take part once.  A crowded trie node is cut into
squares of bounded size, each compared by one task, and what leaves a task is one row per
text, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from docmill.llm.storage import stored
from docmill.llm.url_filter import components
from docmill.llm.words import held_by_worker, slices

TREES = 20
DEPTH = 8  # longest prefix
RECALL = 0.999
SIDE = 512  # texts on a side of a square
MAX_WORDS = 300_000  # remembered hashes of words; forgetting them changes no result


def prefix_length(threshold: float, recall: float = RECALL) -> int:
    """The longest prefix that finds a pair at ``threshold`` with probability ``recall``."""
    for depth in range(DEPTH, 0, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    raise ValueError(f"{TREES} tries don't find pairs at {threshold} with a probability of {recall}")


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = xxh64_intdigest(word)
        return value


def ngrams(words: list[str], n: int) -> np.ndarray:
    """Distinct 32-bit hashes of the n-grams of words; a shorter text is one n-gram."""
    known = held_by_worker("word hashes", _WordHashes)
    if len(known) > MAX_WORDS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    mixed = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for at in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def signature(grams: np.ndarray, depth: int) -> np.ndarray:
    """One hash per trie of the ``depth`` minimum hashes that lead to its node."""
    rng = np.random.default_rng(5)
    factors, shifts = (rng.integers(1, 2**63, TREES * depth, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
    least = np.full(TREES * depth, 2**64 - 1, np.uint64)
    for at in range(0, len(grams), 2000):
        part = grams[at : at + 2000].astype(np.uint64)[:, None]
        np.minimum(least, (part * factors + shifts).min(0), out=least)
    return np.array([xxh64_intdigest(row.tobytes()) for row in least.reshape(TREES, depth)], np.uint64).view(np.int64)


def sketch(docs: DataFrame, n: int, depth: int) -> DataFrame:
    """Per row with words: id, digest of the words, trie nodes, and n-grams."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                words = [(t or "").lower().split() for t in texts]
                grams = [ngrams(w, n) for w in words]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array([xxh3_128_digest(" ".join(w)) for w in words]),
                        pa.array([signature(g, depth) if len(g) else None for g in grams], pa.list_(pa.int64())),
                        pa.array([g.tobytes() for g in grams]),
                    ],
                    names=["id", "digest", "nodes", "grams"],
                )

    return docs.mapInArrow(work, "id bigint, digest binary, nodes array<bigint>, grams binary")


def overlaps(grams: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For each text in turn, how many n-grams it shares with every text."""
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, term = np.unique(np.concatenate(grams), return_inverse=True)
    order = np.argsort(term, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(term))
    starts, at = np.concatenate([[0], ends[:-1]]), 0
    for n, own in enumerate(grams):
        terms = term[at : at + len(own)]
        at += len(own)
        sizes = ends[terms] - starts[terms]
        places = np.repeat(starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        yield n, np.bincount(holders[places], minlength=len(grams))


def _compare(threshold: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links within one square of a trie node: per text their number and the smallest id they lead to."""
        tree, row, column = int(group["tree"].iloc[0]), group["row"].iloc[0], group["column"].iloc[0]
        group = group.sort_values("id")
        ids, part = group["id"].to_numpy(), group["part"].to_numpy()
        nodes = np.stack(group["shared"].to_numpy())
        grams = [np.frombuffer(g, np.uint32) for g in group["grams"]]
        sizes = np.array([len(g) for g in grams])
        links, first = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for n, both in overlaps(grams):
            alike = both >= threshold * (sizes + sizes[n] - both)
            alike[n] = False
            if row != column:
                alike &= part != part[n]
            near = np.flatnonzero(alike)
            # A pair that meets in several tries counts in the first of them.
            if tree:
                near = near[~((nodes[near, :tree] == nodes[n, :tree]) & (nodes[n, :tree] != 0)).any(1)]
            links[n] = len(near)
            met = np.unique(first[[n, *near]])
            if len(met) > 1:  # the link ties groups that were apart so far
                first[np.isin(first, met)] = met[0]
        return pd.DataFrame({"id": ids, "links": links, "least": ids[first]})[links > 0]

    return compare


def join_similar(docs: DataFrame, threshold: float = 0.8, n: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all texts whose sets of word ``n``-grams have a Jaccard similarity of ``threshold``.

    Returns one row per document: ``id_col``, ``text_id`` (smallest id with the same
    words), ``class_id`` (smallest id reached over links) and ``n_links`` (other texts
    it is linked to; copies of a text count once).  Words are parted by white space and
    compared in lower case; a text of fewer than ``n`` words is a single n-gram.  NULL
    texts and those without words stand alone.  Rows without an id are left out; ids
    are whole numbers, and rows that repeat one are joined by it.  Other columns are not returned.
    """
    depth = prefix_length(threshold)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(sketch(rows, n, depth), "sketches")
    texts = stored(sketches.where("nodes IS NOT NULL").groupBy("digest").agg(F.min("id").alias("text_id"), F.first("nodes").alias("nodes")), "texts")

    # Trie nodes with several texts.  Close texts meet in the same company in many tries:
    # nodes with the same members are compared once.
    places = texts.select(F.col("text_id").alias("id"), F.posexplode("nodes").alias("tree", "node"))
    members = places.groupBy("tree", "node").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"), F.min("id").alias("first")).where("size > 1")
    kept = members.groupBy("size", "who", "first").agg(F.min(F.struct("tree", "node")).alias("at")).select("at.*", "size")
    shared = places.join(kept, ["tree", "node"]).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("tree", F.struct("node", "size")))).alias("at"))

    by_tree = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.coalesce(F.element_at("at", t)["node"], F.lit(0)))
    grams = sketches.select("id", "digest", "grams").join(shared, "id").dropDuplicates(["id", "digest"])
    near = grams.select("id", "grams", by_tree.alias("shared"), F.explode("at").alias("tree", "spot"))
    cuts = F.ceil(F.col("spot.size") / SIDE)
    cut = near.withColumn("part", F.pmod(F.xxhash64("id"), cuts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), cuts - 1)))
    squares = cut.select("id", "grams", "shared", "tree", "part", F.col("spot.node").alias("node"), F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"))
    links = stored(squares.groupBy("tree", "node", "row", "column").applyInPandas(_compare(threshold), "id bigint, links bigint, least bigint"), "links")

    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    linked = counts.join(classes, F.col("id") == F.col("node"), "left").select(F.col("id").alias("text_id"), "n_links", F.col("component"))
    # Classes go to the distinct texts first; the copies of a text that very many documents hold are met last, in
    # a join of two stored tables that can be split.
    classed = stored(texts.select("digest", "text_id").join(linked, "text_id", "left"), "text-classes")
    found = sketches.select("id", "digest").join(classed, "digest", "left")
    text_id = F.coalesce("text_id", "id")
    return found.select(F.col("id").alias(id_col), text_id.alias("text_id"), F.coalesce("component", text_id).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))
