"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table lists the frame sizes and is stored in a skippable frame, so any Zstandard decoder
can read the whole file, while format-aware readers get random access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts for the seek table header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<III"
_FOOTER = "<IBI"
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Appends compressed frames to a stream. Call ``finish`` to write the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table at the end of the stream."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        table_end = file.size() - footer_size
        footer = (
            file.read_at(footer_size, table_end)
            if table_end > 0
            else bytes(footer_size)
        )
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table.")
        entry_fmt = _ENTRY_WITH_CHECKSUM if flags & _CHECKSUM_FLAG else _ENTRY
        table_size = n_frames * struct.calcsize(entry_fmt)
        table = file.read_at(table_size, table_end - table_size)
        self._starts = [
            0,
            *accumulate(sizes[0] for sizes in struct.iter_unpack(entry_fmt, table)),
        ]

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. Raises an error if the frame is corrupt."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
