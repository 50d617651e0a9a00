"""Cached tokenization that encodes each distinct text fragment once per task instead of once per occurrence.

If a tokenizer never merges across certain boundaries, a text's token ids are the concatenated ids of the fragments
between them. Fragments are roughly one word long, so most are cache hits, and only the misses reach the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarn.errors import NotFound
from tarn.llm.arrays import TextBuffer, flatten_lists, list_array, lengths_to_offsets

_MAX_CACHE_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 4096


def read_tokenizer_file(path: str | os.PathLike) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable, if set."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if not file.is_file():
        raise NotFound(f"no tokenizer file {file}")
    return file.read_bytes()


def one_by_one(
    encode: Callable[[list[str]], Iterable[list[int]]], strings: pa.Array
) -> pa.Array:
    """Return the token ids of each string, using a tokenizer that takes and returns Python lists."""
    token_ids = list(encode(strings.to_numpy(zero_copy_only=False).tolist()))
    lengths = np.fromiter(map(len, token_ids), np.int64)
    return list_array(
        np.fromiter(chain.from_iterable(token_ids), np.int32),
        lengths_to_offsets(lengths),
    )


class FragmentEncoder:
    """Wraps ``encode`` with a size-bounded cache of token ids per fragment."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._forget()

    def encode(
        self, texts: TextBuffer, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets. ``split_points`` are buffer positions that no token spans."""
        is_boundary = np.zeros(len(texts.data) + 1, np.bool_)
        is_boundary[split_points] = is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = TextBuffer(texts.data, boundaries).strings().dictionary_encode()
        token_ids, offsets = flatten_lists(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        pa.default_memory_pool().release_unused()
        return token_ids, offsets[np.searchsorted(boundaries, texts.offsets)]

    def _ids_of(self, distinct_fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Look up cached fragments in the batch, so the hash table is built from one batch rather than the whole cache.
        batch_indices = pc.index_in(self._fragments, distinct_fragments)
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        uncached = distinct_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(uncached)
        )
        chunks = (
            uncached.slice(start, _FRAGMENTS_PER_CALL)
            for start in range(0, len(uncached), _FRAGMENTS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode, chunks)])
        self._fragments = pa.concat_arrays([self._fragments, uncached])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._fragments, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )
