"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. I/O goes through Arrow filesystems, so a location can be a
mounted path or a `file://`, `hdfs://`, `s3://` or `gs://` URI.
"""

import struct
from itertools import accumulate

import xxhash
import zstandard
from pyarrow import fs

# Seek table layout and magic numbers.
_TABLE_HEADER = "<II"  # skippable-frame magic, frame size excluding this header
_TABLE_ENTRY = "<III"  # compressed size, decompressed size, checksum
_TABLE_FOOTER = "<IBI"  # number of frames, descriptor, seekable magic
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


class FrameWriter:
    """Writer for a new seekable file. The seek table is written only if the `with` block exits without an error."""

    def __init__(self, location: str, level: int):
        filesystem, path = _resolve_filesystem(location)
        filesystem.create_dir(path.rpartition("/")[0])
        self._file = filesystem.open_output_stream(path, compression=None)
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = []

    def __enter__(self) -> "FrameWriter":
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._file:
            if exc_type is None:
                footer = struct.pack(
                    _TABLE_FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
                )
                seek_table = b"".join([*self._entries, footer])
                self._file.write(
                    struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table))
                    + seek_table
                )

    def append(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(
            struct.pack(_TABLE_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1


class FrameReader:
    """Random-access reader that locates frames using the file's seek table."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        self._location = location
        self._file = filesystem.open_input_file(path)
        footer_size = struct.calcsize(_TABLE_FOOTER)
        table_end = self._file.size() - footer_size
        n_frames, descriptor, magic = struct.unpack(
            _TABLE_FOOTER, self._file.read_at(footer_size, table_end)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError(f"{location} doesn't end in a seek table with checksums.")
        table_size = n_frames * struct.calcsize(_TABLE_ENTRY)
        self._entries = list(
            struct.iter_unpack(
                _TABLE_ENTRY, self._file.read_at(table_size, table_end - table_size)
            )
        )
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]
        self._decompressor = zstandard.ZstdDecompressor()

    def __enter__(self) -> "FrameReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def read(self, index: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        compressed_size, size, checksum = self._entries[index]
        content = self._decompressor.decompress(
            self._file.read_at(compressed_size, self._starts[index]), size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {index} of {self._location} is damaged.")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    # Hadoop paths aren't percent-encoded, and use the s3a:// scheme where Arrow expects s3://.
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
