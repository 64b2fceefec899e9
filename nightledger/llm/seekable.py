"""Zstandard seekable format: independent frames followed by a skippable frame that lists their sizes.

Any Zstandard reader can decompress the whole file. The seek table adds random access to individual frames.
"""

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# The format's magic numbers, and the layouts of the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write `content` as a compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads frames by index. Raises `ValueError` if the file is truncated or corrupt."""

    def __init__(self, file: BinaryIO):
        self._file = file
        table_end = file.seek(0, io.SEEK_END) - struct.calcsize(_FOOTER)
        footer = (
            self._read(table_end, struct.calcsize(_FOOTER))
            if table_end >= 0
            else bytes(struct.calcsize(_FOOTER))
        )
        self.frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        table_bytes = self.frames * struct.calcsize(_ENTRY)
        if (magic, descriptor) != (
            _SEEKABLE_MAGIC,
            _HAS_CHECKSUMS,
        ) or table_bytes > table_end:
            raise ValueError("the file doesn't end in a seek table")
        self._entries = list(
            struct.iter_unpack(_ENTRY, self._read(table_end - table_bytes, table_bytes))
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size), decompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content
