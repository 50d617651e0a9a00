"""Token id files in the Zstandard seekable format, which lets readers decompress only the documents they need.

    data frames   independent zstd frames, each holding the little-endian token ids of a few whole documents
    index frame   a skippable frame: bytes per token id, document count, number of documents with a null id (stored
                  first), a checksum, then all document ids as 64-bit and all token counts as 32-bit integers
    seek table    a skippable frame: for each frame above, its compressed size, decompressed size and the low 32 bits of
                  the XXH64 of its decompressed content, then the frame count, a descriptor and a magic number

A standard zstd decoder skips the last two frames and outputs the token ids of all documents in order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tarn.llm.arrays import lengths_to_offsets

# Magic numbers and checksum flag from the format specification. The index uses its own skippable frame magic number.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE = "<II"
_INDEX_HEAD = "<IIII"
_ENTRY = "<III"
_FOOTER = "<IBI"


class TokenFileWriter:
    """Appends documents to an open stream, in frames of about ``frame_bytes`` aligned to document boundaries."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_bytes: int) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._entries = []
        self._doc_ids = []
        self._lengths = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Write a batch of documents, given their ids, flattened token ids and token offsets."""
        data = memoryview(token_ids.astype(f"<u{self._id_bytes}").tobytes())
        byte_offsets = offsets * self._id_bytes
        target_offsets = np.arange(0, len(data), self._frame_bytes)
        frame_bounds = np.unique(
            np.append(
                byte_offsets[np.searchsorted(byte_offsets, target_offsets)], len(data)
            )
        )
        for start, end in zip(frame_bounds[:-1], frame_bounds[1:]):
            self._write(self._compressor.compress(data[start:end]), data[start:end])
        self._doc_ids.append(doc_ids)
        self._lengths.append(np.diff(offsets).astype("<u4").tobytes())

    def finish(self) -> None:
        """Write the index and the seek table."""
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        index_body = b"".join(
            [doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(), *self._lengths]
        )
        index_header = struct.pack(
            _INDEX_HEAD,
            self._id_bytes,
            len(doc_ids),
            doc_ids.null_count,
            _checksum(index_body),
        )
        self._write(_pack_skippable_frame(_INDEX_MAGIC, index_header + index_body), b"")
        footer = struct.pack(
            _FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join([*self._entries, footer]))
        )

    def _write(self, frame: bytes, content: bytes | memoryview) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class TokenFile:
    """Reads an open, seekable stream. ``doc_ids`` holds the document ids and ``offsets`` their token offsets.

    Corrupt data raises :class:`ValueError`, either on open or when the corrupt frame is read.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        file_size = stream.seek(0, 2)
        footer_size = struct.calcsize(_FOOTER)
        footer = self._read(max(0, file_size - footer_size), footer_size).rjust(
            footer_size
        )
        num_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        table_size = num_frames * struct.calcsize(_ENTRY)
        if (
            magic != _SEEKABLE_MAGIC
            or descriptor != _CHECKSUM_FLAG
            or table_size + footer_size > file_size
        ):
            raise ValueError("the token file does not end in a seek table")
        entries = np.frombuffer(
            self._read(file_size - footer_size - table_size, table_size), "<u4"
        ).reshape(-1, 3)
        self._stored = lengths_to_offsets(entries[:, 0])
        self._plain = lengths_to_offsets(entries[:, 1])
        self._checksums = entries[:, 2]

        index = self._stored_frame(num_frames - 1)[struct.calcsize(_SKIPPABLE) :]
        self._id_bytes, num_docs, num_null_ids, checksum = struct.unpack_from(
            _INDEX_HEAD, index
        )
        index_body = index[struct.calcsize(_INDEX_HEAD) :]
        if _checksum(index_body) != checksum:
            raise ValueError("the index of the token file is damaged")
        self.doc_ids = pa.array(
            np.frombuffer(index_body, "<i8", num_docs),
            mask=np.arange(num_docs) < num_null_ids,
        )
        self.offsets = lengths_to_offsets(
            np.frombuffer(index_body, "<u4", num_docs, 8 * num_docs)
        )

    def documents(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the tokens of the documents at ``indices`` in ``doc_ids``. Sorted indices never read a frame twice."""
        starts = self.offsets[indices]
        ends = self.offsets[indices + 1]
        cached_frame_index = tokens = None
        for frame_index, start, end in zip(
            np.searchsorted(self._plain, starts * self._id_bytes, "right") - 1,
            starts,
            ends,
        ):
            if frame_index != cached_frame_index:
                cached_frame_index = frame_index
                tokens = np.frombuffer(
                    self._content(frame_index), f"<u{self._id_bytes}"
                )
            frame_start = self._plain[frame_index] // self._id_bytes
            yield tokens[start - frame_start : end - frame_start]

    def _content(self, frame_index: int) -> bytes:
        try:
            content = zstandard.decompress(self._stored_frame(frame_index))
        except zstandard.ZstdError as error:
            raise ValueError(
                f"frame {frame_index} of the token file is damaged"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise ValueError(f"frame {frame_index} of the token file is damaged")
        return content

    def _stored_frame(self, frame_index: int) -> bytes:
        return self._read(
            self._stored[frame_index],
            self._stored[frame_index + 1] - self._stored[frame_index],
        )

    def _read(self, position: int, length: int) -> bytes:
        self._stream.seek(int(position))
        return self._stream.read(int(length))


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE, magic, len(content)) + content


def _checksum(content: bytes | memoryview) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
