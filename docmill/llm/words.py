"""Encode texts through a cache of the distinct words seen by a Python worker.

Byte-level BPE never merges across the words its split pattern cuts, so a text's
ids are the ids of its words in order.  Natural text repeats its words: each
distinct word is encoded once per worker and texts become array look-ups.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Hashable, Iterable
from itertools import chain
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import regex

T = TypeVar("T")

# The split pattern of byte-level BPE: contractions, then words, numbers and other
# signs with the space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORDS = regex.compile(SPLIT_PATTERN)
# A space before more white space or at the end belongs to a longer white-space word.
_LONG_SPACE = regex.compile(r" (?:\s|$)")

MAX_WORDS = 1_000_000  # cache entries; a full cache starts anew, which changes no result
SLICE_CHARS = 4_000_000  # texts are encoded in slices of about this size, to bound memory


_HELD: dict[Hashable, Any] = {}


def held_by_worker(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` gives, kept in this Python worker until something else is asked for.

    Workers live on from task to task and from job to job.  Each operator keeps the words it
    has met here, so that a worker holds one operator's memory at a time, not that of all.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def load_tokenizer_file(path: str) -> dict:
    """Read a byte-level BPE file of the tokenizers library and check its kind.

    Texts are cut into words on the assumption that the file uses the standard
    split pattern and no normaliser; any other file is refused.
    """
    with open(path, encoding="utf-8") as fh:
        spec = json.load(fh)
    split = spec.get("pre_tokenizer") or {}
    plain = not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or spec.get("normalizer") or spec["model"]["type"] != "BPE" or not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def cut_words(text: str) -> list[str]:
    return _WORDS.findall(text)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``flat[start:start + size]``."""
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])]


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers in a row, where each list starts, and its length."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), np.cumsum(sizes) - sizes, sizes


class _Numbers(dict):
    """Numbers words in order of first sight."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class WordEncoder:
    """Ids of whole texts from ``encode_words``, which encodes distinct words.

    ``encode_words`` gets chunks of text that no token crosses (a word with the
    signs that follow it, up to the next space).  It returns ids in any order, and
    where those of each chunk start and how many they are.
    ``specials`` maps strings that stand for one id wherever a text has them.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]], specials: dict[str, int], limit: int = MAX_WORDS):
        self.encode_words, self.limit = encode_words, limit
        self.specials = specials
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.known = 0
        self.flat = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)

    def _learn(self) -> None:
        fresh = list(self.numbers)[self.known :] if self.known else list(self.numbers)
        if not fresh:
            return
        special = [n for n, w in enumerate(fresh) if w[:1] == "\0" and w[1:] in self.specials]
        names = [fresh[n][1:] for n in special]
        for n in special:
            fresh[n] = ""
        ids, starts, sizes = self.encode_words(fresh)
        starts[special], sizes[special] = len(ids) + np.arange(len(special)), 1
        self.starts = np.concatenate([self.starts, starts + len(self.flat)])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, ids, [self.specials[s] for s in names]]).astype(np.uint32)
        self.known = len(self.numbers)

    def _chunks(self, text: str) -> list[str]:
        if self.special_split and self.special_split.search(text):
            parts = self.special_split.split(text)
            return [w for k, part in enumerate(parts) for w in (["\0" + part] if k % 2 else self._chunks(part))]
        if not text:
            return []
        if _LONG_SPACE.search(text):
            return cut_words(text)
        first, *rest = text.split(" ")
        chunks = [" " + w for w in rest]
        return [first, *chunks] if first else chunks

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text (NULL: none)."""
        if len(self.numbers) > self.limit:
            self._forget()
        number = self.numbers.__getitem__
        words = [np.fromiter(map(number, c), np.int64, len(c)) for c in (self._chunks(t or "") for t in texts)]
        self._learn()
        each = np.concatenate([*words, np.empty(0, np.int64)])
        ids = gather(self.flat, self.starts[each], self.sizes[each])
        sums = np.concatenate([[0], np.cumsum(self.sizes[each])])
        ends = np.cumsum([len(w) for w in words], dtype=np.int64) if words else np.empty(0, np.int64)
        return ids, np.diff(sums[ends], prepend=0)


def slices(texts: pa.Array) -> Iterable[tuple[int, list[str | None]]]:
    """Cut a column of texts into consecutive lists of bounded total size."""
    start, part, size = 0, [], 0
    for n, text in enumerate(texts):
        part.append(value := text.as_py())
        size += len(value or "")
        if size >= SLICE_CHARS:
            yield start, part
            start, part, size = n + 1, [], 0
    if part:
        yield start, part


def packed(values: np.ndarray, counts: np.ndarray, kind: pa.DataType = pa.large_binary()) -> pa.Array:
    """One binary value per text: its part of ``values`` as raw bytes."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.dtype.itemsize
    return pa.Array.from_buffers(kind, len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))])
