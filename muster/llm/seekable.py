"""The Zstandard seekable format: independent frames, followed by a skippable frame with a seek table of their sizes.

Any Zstandard tool can decompress the whole file. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts: header (magic, size), entry (compressed, original size), footer (frames, flags, magic).
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, data: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(data)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(data)))
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reader for files written by ``SeekableWriter``. Raises an error if the file is truncated or corrupt."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), footer_offset)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table")
        table_bytes = n_frames * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_bytes, footer_offset - table_bytes)
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
