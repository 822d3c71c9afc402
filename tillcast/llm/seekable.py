"""Read and write the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table lists the frame sizes to allow random access.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from tillcast.errors import InvalidInputError

# Magic numbers and struct layouts. An entry is a frame's compressed and decompressed size; the footer
# is the number of frames, a flags byte and the magic number.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"


class BundleWriter:
    """Packs records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self.n_bytes = 0
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []
        self._open_frame = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record, and return its frame index and its offset within that frame."""
        location = len(self._frames), len(self._open_frame)
        self._open_frame += record
        self.n_bytes += len(record)
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytes:
        """Flush any open frame and return the complete file, including the seek table."""
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._frames), 0, _SEEKABLE_MAGIC
        )
        return b"".join(
            (
                *self._frames,
                struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            )
        )

    def _close_frame(self) -> None:
        self._frames.append(self._compressor.compress(self._open_frame))
        self._entries.append(
            struct.pack(_ENTRY, len(self._frames[-1]), len(self._open_frame))
        )
        self._open_frame.clear()


class BundleReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        stream.seek(-footer_size, 2)
        n_frames, flags, magic = struct.unpack(_FOOTER, stream.read(footer_size))
        if magic != _SEEKABLE_MAGIC or flags:
            raise InvalidInputError(
                "The bundle does not end in a seek table; it may have been cut short"
            )
        stream.seek(-footer_size - n_frames * entry_size, 2)
        entries = struct.iter_unpack(_ENTRY, stream.read(n_frames * entry_size))
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        self._stream.seek(self._starts[index])
        return zstandard.decompress(
            self._stream.read(self._starts[index + 1] - self._starts[index])
        )
