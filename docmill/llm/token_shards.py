"""Token ids as raw shard files with keyed access through a minimal perfect hash.

``write_shards`` stores the ids of every document, in ascending key order, as plain
little-endian integers in shard files, and builds the key index.  ``read_documents``
finds documents by key and reads their ids back.

Layout under the output folder:

* ``shards/*.ids``: ids only, no headers; training loaders can map them into memory.
* ``manifest``: Parquet, one row per shard: file, first position, id and document counts.
* ``index``: Parquet, one row per bucket of keys.  A bucket's keys are placed by a
  minimal perfect hash: on each level a key that has a slot of the bit map to itself
  takes it, the others go on to the next level.  A key's rank among the set bits is its
  place in the arrays of fingerprints, shards, offsets and lengths.  Keys themselves are
  not stored; fingerprints turn unknown keys away (all but about one in 2**32).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docmill.llm.words import WordEncoder, flattened, gather, held_by_worker, load_tokenizer_file, packed, slices
from docmill.sinks.files import filesystem_of

BUCKET_KEYS = 50_000  # keys aimed at per index bucket
# Remembered words with the signs that follow them, and remembered words; forgetting them changes no result.
CHUNKS, WORDS_BELOW = 450_000, 1_500_000


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys, different for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)


def build_levels(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit maps of a minimal perfect hash over distinct keys, and each key's place."""
    levels, places, rest, taken = [], np.empty(len(keys), np.int64), np.arange(len(keys)), 0
    while len(rest):
        width = 2 * len(rest) + 8
        slot = (mixed(keys[rest], len(levels)) % np.uint64(width)).astype(np.int64)
        alone = np.bincount(slot, minlength=width) == 1
        own = alone[slot]
        places[rest[own]] = taken + (np.cumsum(alone) - 1)[slot[own]]
        taken += int(own.sum())
        levels.append(alone)
        rest = rest[~own]
    return levels, places


def find_places(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The place of each key; -1, or any place, for keys that were not indexed."""
    places, rest, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for number, bits in enumerate(levels):
        slot = (mixed(keys[rest], number) % np.uint64(len(bits))).astype(np.int64)
        own = bits[slot]
        places[rest[own]] = before + (np.cumsum(bits) - 1)[slot[own]]
        before += int(bits.sum())
        rest = rest[~own]
    return places


class _LibraryWords:
    """Ids of distinct words by the tokenizers library, remembered.

    Far fewer words are distinct than words with the signs that follow them.
    """

    def __init__(self, library: Tokenizer):
        self.library = library
        self.width = np.array([len(library.id_to_token(i) or "") for i in range(library.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.flat, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _read(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Words that begin with a space and hold no other white space at their ends keep
        # their tokens side by side, so the library gets many in one call.  A byte-level
        # token has one sign per byte: lengths in bytes tell the words apart again.
        starts, sizes, found, at = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        apart = np.fromiter((len(w) < 2 or w[0] != " " or w[1].isspace() or w[-1].isspace() for w in words), bool, len(words))
        joined, alone = np.flatnonzero(~apart), np.flatnonzero(apart)
        for part in np.split(joined, range(2000, len(joined), 2000)):
            some = [words[n] for n in part]
            ids = np.array(self.library.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, np.int64)
            ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(w.encode()) for w in some])) + 1
            sizes[part] = np.diff(ends, prepend=0)
            starts[part] = at + ends - sizes[part]
            found.append(ids)
            at += len(ids)
        encoded = self.library.encode_batch_fast([words[n] for n in alone], add_special_tokens=False)
        ids, starts[alone], sizes[alone] = flattened([e.ids for e in encoded])
        starts[alone] += at
        return np.concatenate([*found, ids]), starts, sizes

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each word."""
        if len(self.numbers) > WORDS_BELOW:
            self._forget()
        fresh = list({w: None for w in words if w not in self.numbers})
        self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh))))
        ids, starts, sizes = self._read(fresh)
        self.starts, self.sizes = np.concatenate([self.starts, starts + len(self.flat)]), np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, ids.astype(np.uint32)])
        each = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        return gather(self.flat, self.starts[each], self.sizes[each]), self.sizes[each]


def _encoder(path: str) -> WordEncoder:
    spec = load_tokenizer_file(path)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    words = _LibraryWords(library)
    signs = {s: library.encode(s, add_special_tokens=False).ids[0] for s in ".,;:!?"}

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # One sign after a word of letters is always a token of its own.
        after = np.fromiter((signs[c[-1]] if c[-1:] in signs and c[-2:-1].isalpha() and c[1:-1].isalpha() else -1 for c in chunks), np.int64, len(chunks))
        ids, sizes = words.encode([c if sign < 0 else c[:-1] for c, sign in zip(chunks, after.tolist())])
        ends, signed = np.cumsum(sizes), after >= 0
        ids, sizes = np.insert(ids, ends[signed], after[signed]), sizes + signed
        return ids, np.cumsum(sizes) - sizes, sizes

    return WordEncoder(encode_chunks, {t["content"]: t["id"] for t in spec["added_tokens"]}, CHUNKS)


def write_shards(docs: DataFrame, out: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", shards: int | None = None) -> DataFrame:
    """Encode whole texts into shard files under ``out`` and index them; returns the manifest.

    Ids follow in ascending order of ``id_col`` (a whole number), each document
    ending with ``end_id``.  NULL and empty texts hold the end id alone.  Rows without
    a key come first and have no index entry; of rows that repeat a key, the index
    knows the one with the smallest text.  An empty table gives an empty manifest.
    Other columns are left alone.  ``shards`` defaults to one per input split.

    A task writes under a name of its own and reports it in the manifest, which is
    stored once all tasks are done: files of lost or repeated tasks are never read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("key"), F.col(text_col).cast("string").alias("text"))
    shards = shards or max(rows.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    folder = out.rstrip("/") + "/shards"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held_by_worker(("shards", tokenizer), lambda: _encoder(tokenizer))
        kind = np.dtype("<u2" if max(encoder.specials.values(), default=0) < 2**16 and end_id < 2**16 and Tokenizer.from_file(tokenizer).get_vocab_size() <= 2**16 else "<u4")
        name, sink, at = f"{uuid.uuid4().hex}.ids", None, 0
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                if sink is None:
                    filesystem, base = filesystem_of(folder)
                    filesystem.create_dir(base, recursive=True)
                    sink = filesystem.open_output_stream(f"{base}/{name}")
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                sink.write(ids.astype(kind).tobytes())
                starts = at + np.cumsum(counts) - counts
                at += len(ids)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array([name] * len(texts)), pa.array([kind.itemsize] * len(texts), pa.int32()), pa.array(starts), pa.array(counts)], names=["key", "shard", "width", "at", "n_tokens"])
        if sink is not None:
            sink.close()

    placed = rows.repartitionByRange(shards, "key").sortWithinPartitions("key", "text").mapInArrow(work, "key bigint, shard string, width int, at bigint, n_tokens bigint")
    placed.write.parquet(f"{out}/entries")
    entries = spark.read.parquet(f"{out}/entries")

    by_shard = entries.groupBy("shard", "width").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"), F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_ids"))
    # One row per shard file, so a single running sum over them is small.
    before = Window.orderBy(F.col("first_key").asc_nulls_first(), "last_key").rowsBetween(Window.unboundedPreceding, -1)
    by_shard.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{out}/manifest")

    keys = entries.where("key IS NOT NULL").groupBy("key").agg(F.min(F.struct("shard", "at", "n_tokens")).alias("e"))
    buckets = max(1, -(-entries.count() // BUCKET_KEYS))
    _with_bucket(keys.select("key", "e.*"), buckets).groupBy("bucket").applyInPandas(_index_bucket, "bucket bigint, buckets bigint, widths array<bigint>, bits binary, shards array<string>, table binary").withColumn("buckets", F.lit(buckets).cast("bigint")).write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/manifest")


def _with_bucket(keys: DataFrame, buckets: int) -> DataFrame:
    return keys.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))


_ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("at", "<i8"), ("n_tokens", "<i8")])


def _index_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["key"].to_numpy(np.int64)
    levels, places = build_levels(keys)
    names, shard = np.unique(rows["shard"].to_numpy(str), return_inverse=True)
    table = np.empty(len(keys), _ENTRY)
    table["fingerprint"][places], table["shard"][places] = fingerprints(keys), shard
    table["at"][places], table["n_tokens"][places] = rows["at"], rows["n_tokens"]
    bits = np.packbits(np.concatenate(levels)).tobytes()
    return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "buckets": [0], "widths": [[len(x) for x in levels]], "bits": [bits], "shards": [names.tolist()], "table": [table.tobytes()]})


def _look_up(keys: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Resolve one bucket's keys; those without an entry are left out."""
    wanted = keys["key"].to_numpy(np.int64)
    if index.empty or not len(wanted):
        return pd.DataFrame({"key": [], "shard": [], "at": [], "n_tokens": []})
    one = index.iloc[0]
    widths = np.asarray(one["widths"])
    bits = np.unpackbits(np.frombuffer(one["bits"], np.uint8), count=int(widths.sum())).astype(bool)
    places = find_places(np.split(bits, np.cumsum(widths)[:-1]), wanted)
    found = np.frombuffer(one["table"], _ENTRY)[places]
    known = (places >= 0) & (found["fingerprint"] == fingerprints(wanted))
    found = found[known]
    return pd.DataFrame({"key": wanted[known], "shard": np.asarray(one["shards"], object)[found["shard"]], "at": found["at"], "n_tokens": found["n_tokens"]})


def read_documents(spark: SparkSession, out: str, keys: DataFrame) -> DataFrame:
    """Read the ids of the documents whose keys are in the first column of ``keys``.

    Returns one row for each distinct key that is in the index: that column, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers, the end id included).  NULL and unknown keys give no row.
    """
    name, kind = keys.columns[0], keys.dtypes[0][1]
    wanted = keys.select(F.col(name).cast("bigint").alias("key")).where("key IS NOT NULL").distinct()
    index, manifest = spark.read.parquet(f"{out}/index"), spark.read.parquet(f"{out}/manifest")
    one = index.select("buckets").first()
    found = _with_bucket(wanted, one.buckets if one else 1).groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(_look_up, "key bigint, shard string, at bigint, n_tokens bigint")
    placed = found.join(manifest.select("shard", "width", "start"), "shard")
    folder = out.rstrip("/") + "/shards"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(folder)
        opened, source = None, None
        for batch in batches:
            for at in range(0, len(batch), 1000):  # bounds the ids held at once
                part = batch.slice(at, 1000)
                texts = []
                for shard, width, first, count in zip(*(part.column(n).to_pylist() for n in (1, 2, 3, 4))):
                    if shard != opened:
                        if source is not None:
                            source.close()
                        opened, source = shard, filesystem.open_input_file(f"{base}/{shard}")
                    source.seek(first * width)
                    texts.append(np.frombuffer(source.read(count * width), f"<u{width}").astype("<u4"))
                ids = packed(np.concatenate(texts), np.array([len(t) for t in texts])).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(5), part.column(4), ids], names=["key", "start", "n_tokens", "ids"])

    # Sorted by file and place, a task reads its documents front to back.
    rows = placed.select("key", "shard", "width", "at", "n_tokens", (F.col("start") + F.col("at")).alias("start"))
    rows = rows.repartition("shard").sortWithinPartitions("shard", "at")
    return rows.mapInArrow(work, "key bigint, start bigint, n_tokens bigint, ids binary").select(F.col("key").cast(kind).alias(name), "start", "n_tokens", "ids")
