"""Find secrets in texts: keyword automaton, anchored patterns, checksums.

One Aho-Corasick pass over a text finds the keywords that can begin a secret.  Only at
those places is the pattern of that kind tried, anchored there.  Kinds whose format
carries a checksum are reported only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_matches(token: str) -> bool:
    """Whether the last 6 signs are the base-62 CRC-32 of the 30 before them."""
    body, value = token[-36:-6], 0
    for sign in token[-6:]:
        value = value * 62 + BASE62.index(sign)
    return value == zlib.crc32(body.encode())


def base58_matches(key: str) -> bool:
    """Whether the last 4 bytes of a base-58 key are the double SHA-256 of the rest."""
    value = 0
    for sign in key:
        value = value * 58 + BASE58.index(sign)
    if value >= 1 << 656:
        return False
    data = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


class Kind(NamedTuple):
    name: str
    keywords: list[str]  # in lower case; every match begins with one of them
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


KINDS = [
    Kind(
        "assign",
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[2]) >= 6,
    ),
    Kind("access", ["akia"], re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    # Any four hexadecimal digits can begin a long run of them.
    Kind("hex", ["".join(x) for x in product("0123456789abcdef", repeat=4)], re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    Kind("github", ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"], re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_matches(m[0])),
    Kind("npm", ["npm_"], re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_matches(m[0])),
    Kind("wallet", ["xprv"], re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])"), lambda m: base58_matches(m[0])),
]

_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of each secret, by start and then kind.

    Per kind, matches are taken from the left and don't overlap; a match that is
    turned down still uses up its text.  Places count code points, ends excluded.
    """
    folded = text.lower()
    if len(folded) != len(text):  # some letters become two; places must not move
        folded = text.translate(_ASCII_LOWER)
    after, found = [0] * len(KINDS), []
    for last, (number, size) in _automaton().iter(folded):
        start = last - size + 1
        if start >= after[number] and (match := KINDS[number].pattern.match(text, start)):
            after[number] = match.end()
            if KINDS[number].accept(match):
                found.append((start, match.end(), number))
    return sorted(found, key=lambda s: (s[0], s[2]))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of each whole text; returns ``id_col`` and ``spans``.

    ``spans`` is an array of (kind, start, end) in order of start.  NULL and empty
    texts have none.  Rows are kept as they are, repeated or without an id; other
    columns are not returned.
    """
    names = pa.array([k.name for k in KINDS])
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, spans = [0], []
            for text in batch.column(1):
                spans += find_secrets(text.as_py() or "")
                ends.append(len(spans))
            start, end, kind = (pa.array([s[n] for s in spans], pa.int32()) for n in range(3))
            parts = pa.StructArray.from_arrays([names.take(kind), start, end], names=["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)], names=[id_col, "spans"])

    return rows.mapInArrow(work, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, spans {SPANS}")
