"""Seekable Zstandard files: independent frames and a trailing seek table.

The layout follows the public seekable format.  Every frame decompresses on
its own.  The file ends in a skippable frame that lists each frame's compressed
size, its decompressed size and the low 32 bits of the XXH64 of its content, so
a reader fetches and checks only the frames it needs, and a plain ``zstd``
reader still decompresses the whole file.
"""

from __future__ import annotations

import itertools
import struct

import xxhash
import zstandard
from pyarrow.fs import FileSystem

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
ENTRY = "<III"  # compressed size, decompressed size, checksum
FOOTER = "<IBI"  # number of frames, flags, magic number
HEADER = "<II"  # magic number, size of the table and footer


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a URI (``file:``, ``hdfs:``, ``s3:``...) or plain path."""
    return FileSystem.from_uri(uri)


class FrameWriter:
    """Writes frames one after another; ``close`` appends the seek table."""

    def __init__(self, uri: str, level: int = 3):
        store, path = open_store(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = store.open_output_stream(path, compression=None)
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def write_frame(self, content: bytes) -> int:
        """Compress ``content`` as one frame and return the frame's number."""
        frame = self._compressor.compress(content)
        self._out.write(frame)
        checksum = xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
        self._entries.append((len(frame), len(content), checksum))
        return len(self._entries) - 1

    def close(self) -> None:
        table = b"".join(struct.pack(ENTRY, *entry) for entry in self._entries)
        footer = struct.pack(FOOTER, len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self._out.write(struct.pack(HEADER, SKIPPABLE_MAGIC, len(table) + len(footer)))
        self._out.write(table + footer)
        self._out.close()


class FrameReader:
    """Reads single frames of a seekable file, found through its seek table."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.uri = uri
        self._file = store.open_input_file(path)
        size = self._file.size()
        tail = size - struct.calcsize(FOOTER)
        count, flags, magic = struct.unpack(FOOTER, self._file.read_at(size - tail, tail))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
            raise ValueError(f"{uri} has no seek table with checksums")
        length = count * struct.calcsize(ENTRY)
        table = self._file.read_at(length, tail - length)
        self._entries = list(struct.iter_unpack(ENTRY, table))
        self._starts = [0, *itertools.accumulate(entry[0] for entry in self._entries)]
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._entries)

    def read_frame(self, number: int) -> bytes:
        """Decompress one frame, raising ``ValueError`` if its checksum differs."""
        compressed, size, checksum = self._entries[number]
        frame = self._file.read_at(compressed, self._starts[number])
        content = self._decompressor.decompress(frame, max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} of {self.uri} fails its checksum")
        return content

    def close(self) -> None:
        self._file.close()


class FrameSource:
    """Reads frames of many files, keeping the file of the last read open."""

    def __init__(self) -> None:
        self._reader: FrameReader | None = None

    def read_frame(self, uri: str, number: int) -> bytes:
        if self._reader is None or self._reader.uri != uri:
            self.close()
            self._reader = FrameReader(uri)
        return self._reader.read_frame(number)

    def close(self) -> None:
        if self._reader is not None:
            self._reader.close()
            self._reader = None
