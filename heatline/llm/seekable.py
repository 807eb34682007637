"""Reader and writer for the zstandard seekable format: independent frames, then a seek table.

The table is a skippable frame, so any zstandard tool can still decompress the file as a whole.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from heatline.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag, and struct layouts for the seek table's header, entries
# (compressed size, decompressed size, checksum) and footer (frame count, flags, magic number).
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(OSError):
    """Raised when a seek table or frame is corrupt."""


class FrameWriter:
    """Appends frames to a stream. The file is complete only after `close`."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self.stream = stream
        self.n_frames = 0
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def append(self, content: bytes) -> None:
        """Compress ``content`` and write it as an independent frame."""
        frame = self._compressor.compress(content)
        self.stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )
        self.n_frames += 1

    def close(self) -> None:
        """Write the seek table and close the stream."""
        table = self._entries + struct.pack(
            _FOOTER, self.n_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self.stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Reads frames by index. ``content_starts`` holds each frame's decompressed byte offset."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._last(struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "The file does not end in a seek table with checksums."
            )
        table = self._last(
            n_frames * struct.calcsize(_ENTRY) + struct.calcsize(_FOOTER)
        )
        frame_sizes, content_sizes, self._checksums = (
            np.frombuffer(table, "<u4", 3 * n_frames).reshape(-1, 3).T
        )
        self._frame_starts = lengths_to_offsets(frame_sizes)
        self.content_starts = lengths_to_offsets(content_sizes)

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame and verify its checksum, without reading any other frame."""
        start, end = self._frame_starts[frame_index : frame_index + 2].tolist()
        try:
            content = zstandard.decompress(self.file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(f"Frame {frame_index} does not match its checksum.")
        return content

    def _last(self, n_bytes: int) -> bytes:
        if n_bytes > self.file.size():
            raise CorruptFileError("The file is shorter than its seek table.")
        return self.file.read_at(n_bytes, self.file.size() - n_bytes)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
