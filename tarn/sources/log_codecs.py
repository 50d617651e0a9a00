"""Decode complete or in-progress compressed event logs, which Spark's text source cannot read.

Spark writes lz4 and snappy logs with lz4-java and snappy-java framing, which differs from Hadoop's. For every codec,
a truncated final block is treated as end of file, since the application may still be writing it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard

CODECS = ("zstd", "zst", "lz4", "snappy")

# Several copies of a batch are held in memory while converting it from bytes to Arrow strings.
_BYTES_PER_BATCH = 1 << 20

# lz4 block header: magic bytes, compression method, compressed size, uncompressed size and checksum.
_LZ4_HEADER, _LZ4_COMPRESSED = "<8xBII4x", 0x20
# A snappy stream starts with magic bytes and two version numbers; each block is prefixed with its compressed size.
_SNAPPY_PREAMBLE_BYTES, _SNAPPY_HEADER = 16, ">I"


def decode_lines(codec: str, content: BinaryIO) -> Iterator[list[str]]:
    """Decompress a file and yield its lines in batches of about 1 MB."""
    if codec not in CODECS:
        raise ValueError(f"unsupported codec {codec!r}")
    buffer = bytearray()
    for block in {
        "lz4": _decompress_lz4_blocks,
        "snappy": _decompress_snappy_blocks,
    }.get(codec, _decompress_zstd_blocks)(content):
        buffer += block
        if len(buffer) >= _BYTES_PER_BATCH and b"\n" in block:
            complete_lines, _, buffer = buffer.rpartition(b"\n")
            yield complete_lines.decode(errors="replace").split("\n")
    if buffer:
        yield buffer.removesuffix(b"\n").decode(errors="replace").split("\n")


def _decompress_zstd_blocks(content: BinaryIO) -> Iterator[bytes]:
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    while block := reader.read(_BYTES_PER_BATCH):
        yield block


def _decompress_lz4_blocks(content: BinaryIO) -> Iterator[bytes]:
    for method, compressed_size, uncompressed_size in _read_block_headers(
        content, _LZ4_HEADER
    ):
        if len(block := content.read(compressed_size)) == compressed_size:
            yield (
                pa.decompress(block, uncompressed_size, "lz4_raw", asbytes=True)
                if method & _LZ4_COMPRESSED
                else block
            )


def _decompress_snappy_blocks(content: BinaryIO) -> Iterator[bytes]:
    content.read(_SNAPPY_PREAMBLE_BYTES)
    for (compressed_size,) in _read_block_headers(content, _SNAPPY_HEADER):
        if len(block := content.read(compressed_size)) == compressed_size:
            yield pa.decompress(
                block, _decode_leading_varint(block), "snappy", asbytes=True
            )


def _read_block_headers(
    content: BinaryIO, header_format: str
) -> Iterator[tuple[int, ...]]:
    """Yield block headers from the current file position. The caller must consume each block's payload."""
    header_size = struct.calcsize(header_format)
    while len(header := content.read(header_size)) == header_size:
        yield struct.unpack(header_format, header)


def _decode_leading_varint(block: bytes) -> int:
    """Decode the uncompressed size from the varint (7 bits per byte) at the start of a snappy block."""
    last_index = next(i for i, byte in enumerate(block) if byte < 0x80)
    return sum((block[i] & 0x7F) << (7 * i) for i in range(last_index + 1))
