"""The seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard reader can decode the file as a regular stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Struct layouts and magic numbers defined by the format specification.
_TABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Builds a seekable Zstandard file in memory, one frame at a time."""

    def __init__(self, level: int) -> None:
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._frames.append(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )

    def finish(self) -> bytes:
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        header = struct.pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table))
        return b"".join([*self._frames, header, seek_table])


class SeekableReader:
    """Provides random access to an open file, reading only the seek table and requested frames."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = file.size() - footer_size
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(footer_size, footer_offset)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        seek_table = file.read_at(table_size, footer_offset - table_size)
        self._file = file
        self._entries = list(struct.iter_unpack(_ENTRY_FORMAT, seek_table))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def frame(self, index: int) -> bytes:
        compressed_size, content_size, checksum = self._entries[index]
        content = zstandard.decompress(
            self._file.read_at(compressed_size, self._starts[index]), content_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} does not match its checksum")
        return content
