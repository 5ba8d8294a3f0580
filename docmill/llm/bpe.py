"""Byte-pair encoding and decoding by a walk over a trie of distinct words.

The encoding of a byte string is fixed by the last token of each of its prefixes:
token ``t`` ends prefix ``i`` if the token before it, the last one of prefix
``i - len(t)``, and ``t`` stay apart when merged on their own.  The words of a
batch form a trie.  Visiting it depth first keeps one last token per depth, so a
prefix that many words share is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmill.llm.words import WordEncoder, cut_words, flattened, gather, held_by_worker, load_tokenizer_file, packed, slices


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}


class TrieEncoder:
    """Encodes distinct words; holds the vocabulary and its merge ranks."""

    def __init__(self, spec: dict):
        signs = byte_signs()
        added = {t["content"] for t in spec["added_tokens"]}
        self.tokens = {bytes(map(signs.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in added}
        # What every beginning of a token stands for itself, or -1.
        self.begun = {t[:n]: -1 for t in self.tokens for n in range(1, len(t))} | self.tokens
        self.rank: dict[int, int] = {}  # of the merge that makes a token; single bytes have none
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        vocab = spec["model"]["vocab"]
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair] = rank
            if whole not in self.rank:
                self.rank[whole], self.parts[whole] = rank, pair
        self.apart: dict[tuple[int, int], bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens together gives the same two tokens.

        Undo both tokens' merges from the latest to the first and look at the two
        pieces that touch.  They would have joined if their own merge comes before
        the merges that used them up; of equal merges the one further left is first.
        """
        gone_left = gone_right = inf
        while True:
            across = self.merges.get((left, right), inf)
            if across < gone_left and across <= gone_right and across < inf:
                return False
            made_left, made_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                gone_left, left = made_left, self.parts[left][1]
            else:
                gone_right, right = made_right, self.parts[right][0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word, in the order given."""
        begun, apart = self.begun, self.apart
        if len(apart) > 500_000:
            apart.clear()
        out: list[list[int]] = [[]] * len(words)
        # Sorted words are the trie's leaves in depth-first order: what two neighbours
        # share is the path from the root to the node where they part.  For each depth on
        # the path: the last token, where it starts, and the starts of tokens still open.
        path, last, begins, opened = b"", [-1], [0], [()]
        for n in sorted(range(len(words)), key=words.__getitem__):
            word = words[n]
            shared, most = 0, min(len(word), len(path))
            if word[:most] == path[:most]:
                shared = most
            else:
                while word[shared] == path[shared]:
                    shared += 1
            del last[shared + 1 :], begins[shared + 1 :], opened[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                still, found = [], False
                for start in (*opened[-1], end - 1):
                    token = begun.get(word[start:end])
                    if token is None:
                        continue
                    still.append(start)
                    if found or token < 0:
                        continue
                    if start:
                        pair = last[start], token
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self.stay_apart(*pair)
                        if not fits:
                            continue
                    found = True
                    last.append(token)
                    begins.append(start)
                opened.append(still)
            path, ids, at = word, [], len(word)
            while at:
                ids.append(last[at])
                at = begins[at]
            out[n] = ids[::-1]
        return out


def _encoder(path: str) -> WordEncoder:
    spec = load_tokenizer_file(path)
    trie = TrieEncoder(spec)

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cut = [cut_words(c) for c in chunks]
        distinct = list({w for words in cut for w in words})
        ids = dict(zip(distinct, trie.encode_words([w.encode() for w in distinct])))
        return flattened([[i for w in words for i in ids[w]] for words in cut])

    return WordEncoder(encode_chunks, {t["content"]: t["id"] for t in spec["added_tokens"]})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, where each starts, and its length."""
    spec, signs = load_tokenizer_file(path), byte_signs()
    by_id = {i: bytes(map(signs.__getitem__, s)) for s, i in spec["model"]["vocab"].items() if all(c in signs for c in s)}
    by_id |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    table = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    sizes = np.array([len(t) for t in table], np.int64)
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum(sizes) - sizes, sizes


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts; returns ``id_col``, ``n_tokens`` and ``ids``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library, readable on
    every executor.  ``ids`` holds the token ids as little-endian unsigned 32-bit
    integers.  Strings of special tokens in a text become their ids, as the library
    does.  NULL and empty texts have no ids; rows are kept as they are, repeated or
    without an id.  Other columns are not returned.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held_by_worker(("bpe", tokenizer), lambda: _encoder(tokenizer))
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                ids, counts = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(counts), packed(ids.astype("<u4"), counts).cast(pa.binary())],
                    names=[id_col, "n_tokens", "ids"],
                )

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(work, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Turn the ``ids`` column back into ``text``; the other columns stay.

    Ids outside the vocabulary stand for nothing, bytes that are not UTF-8 become
    U+FFFD, and NULL ids give a NULL text.
    """
    others = [c for c in encoded.columns if c not in ("ids", "text")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, starts, sizes = _token_bytes(tokenizer)

        def text_of(ids: bytes | None) -> str | None:
            if ids is None:
                return None
            known = np.frombuffer(ids, "<u4")
            known = known[known < len(sizes)]
            return gather(flat, starts[known], sizes[known]).tobytes().decode("utf-8", "replace")

        for batch in batches:
            ids = batch.column(len(others))
            # A few texts at a time: decoding needs many times their size in memory.
            for at in range(0, len(batch), 500):
                part = [text_of(v.as_py()) for v in ids.slice(at, 500)]
                yield pa.RecordBatch.from_arrays([*(c.slice(at, 500) for c in batch.columns[: len(others)]), pa.array(part, pa.string())], names=[*others, "text"])

    rows = encoded.select(*others, "ids")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(work, f"{kinds}, text string")
