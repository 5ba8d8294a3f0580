"""HWP (Hangul word processor) body sections as tagged records.

An HWP 5 file is an OLE compound file.  ``FileHeader`` says (bit 0 of byte
36) whether streams are compressed; ``BodyText/Section<N>`` streams hold the
records, raw-deflated when compressed.  A record header is a little-endian
32-bit word: tag in bits 0-9, level in bits 10-19, payload size in bits
20-31, where 0xFFF means the real size follows as another 32-bit word.  Tag
67 carries paragraph text as UTF-16LE.
"""

from __future__ import annotations

import re
import struct
import zlib

from pyspark.sql import DataFrame

from docmill.sources.decoding import decode_objects
from docmill.sources.ole import CompoundFile

HWP_RECORDS = "version_id bigint, section_no int, record_no int, tag int, level int, text string, error string"
PARA_TEXT = 67
_SECTION = re.compile(r"^BodyText/Section([0-9]+)$")


def inflate_section(data: bytes, compressed: bool) -> bytes:
    if not compressed:
        return data
    inflater = zlib.decompressobj(-15)
    out = inflater.decompress(data)
    if not inflater.eof:
        raise ValueError("compressed section ends early")
    return out


def section_records(data: bytes) -> list[dict]:
    """Walk the records of one inflated section stream."""
    rows, pos, n = [], 0, 0
    while pos + 4 <= len(data):
        (header,) = struct.unpack_from("<I", data, pos)
        pos += 4
        tag, level, size = header & 0x3FF, (header >> 10) & 0x3FF, (header >> 20) & 0xFFF
        if size == 0xFFF:
            if pos + 4 > len(data):
                raise ValueError("truncated extended record size")
            (size,) = struct.unpack_from("<I", data, pos)
            pos += 4
        payload = data[pos : pos + size]
        if len(payload) < size:
            raise ValueError("truncated record payload")
        pos += size
        text = payload.decode("utf-16-le", errors="replace") if tag == PARA_TEXT else None
        rows.append({"record_no": n, "tag": tag, "level": level, "text": text})
        n += 1
    return rows


def decode_hwp_streams(streams: dict[str, bytes]) -> list[dict]:
    """Records of every body section, given the container's streams by path."""
    header = streams.get("FileHeader")
    if header is None or len(header) < 37:
        raise ValueError("missing or short FileHeader stream")
    compressed = bool(header[36] & 1)
    rows = []
    sections = sorted((int(m.group(1)), name) for name in streams if (m := _SECTION.match(name)))
    for section_no, name in sections:
        for row in section_records(inflate_section(streams[name], compressed)):
            rows.append({"section_no": section_no, **row})
    return rows


def open_ole_streams(content: bytes) -> dict[str, bytes]:
    """The file header and the body sections, by path."""
    ole = CompoundFile(content)
    return {path: ole.read(path) for path in ole.streams if path == "FileHeader" or _SECTION.match(path)}


def decode_hwp(content: bytes, opener=open_ole_streams) -> list[dict]:
    return decode_hwp_streams(opener(content))


def scan_hwp_records(listing: DataFrame, opener=open_ole_streams) -> DataFrame:
    return decode_objects(listing, "hwp", lambda content: decode_hwp(content, opener), HWP_RECORDS)
