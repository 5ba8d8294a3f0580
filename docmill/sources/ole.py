"""Streams of an OLE compound file, the container that HWP documents come in.

The file is cut into sectors.  A table says for each sector which one follows it, so a stream
is a chain of sectors; small streams lie in a chain of their own, cut into smaller
sectors.  Directory entries form a tree per folder.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

SIGNATURE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
END, FREE, NONE = 0xFFFFFFFE, 0xFFFFFFFF, 0xFFFFFFFF
FOLDER, STREAM, ROOT = 1, 2, 5


def _follow(table: list[int], first: int) -> Iterator[int]:
    """Sectors of a chain; a damaged one that never ends is refused."""
    seen = 0
    while first != END:
        if first >= len(table) or seen > len(table):
            raise ValueError("broken sector chain")
        yield first
        first, seen = table[first], seen + 1


class CompoundFile:
    """Reads streams by path, such as ``BodyText/Section0``.

    Raises ``ValueError`` if the bytes are no compound file or end before a sector in use.
    """

    def __init__(self, data: bytes):
        if data[:8] != SIGNATURE or len(data) < 512:
            raise ValueError("not an OLE compound file")
        self.data = data
        shift, small_shift = struct.unpack_from("<HH", data, 30)
        self.size, self.small_size = 1 << shift, 1 << small_shift
        first_entry, _, self.cutoff, first_small, _, more = struct.unpack_from("<6I", data, 48)
        tables = list(struct.unpack_from("<109I", data, 76))
        while more not in (END, FREE):  # large files list further table sectors in a chain
            *found, more = self._numbers(more)
            tables += found
            if len(tables) * self.size > len(data) + 110 * self.size:
                raise ValueError("broken sector chain")
        self.table = [n for sector in tables if sector != FREE for n in self._numbers(sector)]
        used = max((n for n, after in enumerate(self.table) if after != FREE), default=-1)
        if (used + 1) * self.size >= len(data):
            raise ValueError("the file ends before its last sector")
        self.small_table = [n for sector in _follow(self.table, first_small) for n in self._numbers(sector)]
        listed = self._chain(first_entry)
        self.entries = [listed[n : n + 128] for n in range(0, len(listed), 128)]
        self.small = self._chain(*struct.unpack_from("<I", self.entries[0], 116))
        self.streams = dict(self._walk(self._child(0), ""))

    def _sector(self, n: int) -> bytes:
        return self.data[(n + 1) * self.size : (n + 2) * self.size]

    def _numbers(self, sector: int) -> tuple[int, ...]:
        found = self._sector(sector)
        if len(found) < self.size:
            raise ValueError("the file ends inside its sector table")
        return struct.unpack(f"<{self.size // 4}I", found)

    def _chain(self, first: int) -> bytes:
        return b"".join(map(self._sector, _follow(self.table, first)))

    def _child(self, n: int) -> int:
        return struct.unpack_from("<I", self.entries[n], 76)[0]

    def _walk(self, top: int, folder: str) -> Iterator[tuple[str, int]]:
        """Paths of all streams below a directory entry and its siblings."""
        open_, seen = [(top, folder)], set()
        while open_:
            n, folder = open_.pop()
            if n == NONE or n in seen:
                continue
            seen.add(n)
            entry = self.entries[n]
            width, kind, _, left, right, child = struct.unpack_from("<HBBIII", entry, 64)
            path = folder + entry[: max(0, width - 2)].decode("utf-16-le", "replace")
            if kind == STREAM:
                yield path, n
            open_ += [(left, folder), (right, folder), (child, path + "/")]

    def read(self, path: str) -> bytes:
        first, size = struct.unpack_from("<II", self.entries[self.streams[path]], 116)
        if not size:
            return b""
        if size < self.cutoff:
            step = self.small_size
            found = b"".join(self.small[n * step : (n + 1) * step] for n in _follow(self.small_table, first))
        else:
            found = self._chain(first)
        if len(found) < size:
            raise ValueError(f"stream {path} ends early")
        return found[:size]
