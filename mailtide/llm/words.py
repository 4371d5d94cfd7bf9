"""Tokenize and hash an Arrow text column without creating a Python object per word."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mailtide.functions.buffers import get_bytes_and_offsets
from mailtide.llm.arrays import (
    combine_hashes,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes that match ``pattern`` to 1, others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
# Digits, lowercase ASCII letters and all non-ASCII bytes.
ALPHANUMERIC = build_byte_class_table(rb"[0-9a-z\x80-\xFF]")


def text_bytes(
    texts: pa.Array | pa.ChunkedArray, end: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, each terminated by ``end``, and their offsets.

    Nulls are treated as empty strings.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.binary()).fill_null(b"")
    if end:
        texts = pc.binary_join_element_wise(texts, b"", end)
    content, offsets = get_bytes_and_offsets(texts)
    return content.to_pybytes(), offsets


def uint64_windows(content: bytes) -> np.ndarray:
    """Return sliding 8-byte windows as little-endian uint64 values, zero-padded at the end."""
    return np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))


def hash_slices(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``content[start:end]``. Slices must be non-empty."""
    windows = uint64_windows(content)
    sizes = ends - starts
    hashes = combine_hashes(
        sizes.view(np.uint64), windows[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        block = windows[starts[pending] + offset] & _LOW_BYTES[np.minimum(remaining, 8)]
        hashes[pending] = combine_hashes(hashes[pending], block)
        pending = pending[remaining > 8]
    bounds = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(content[start:end]) for start, end in bounds
    ]
    return hashes


class Words:
    """A tokenized batch of texts, where a word is a maximal run of word bytes.

    Words are indexed across the batch: text ``i`` covers ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: bytes = NON_SPACE,
        lower: bool = False,
    ):
        content, text_offsets = text_bytes(texts, end=b" ")
        self._content = content.lower() if lower else content
        is_word_byte = np.frombuffer(self._content.translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.offsets = (np.searchsorted(self._edges, text_offsets) + 1) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_slices(self._content, self._edges[::2], self._edges[1::2])

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each word."""
        starts = self._edges[::2]
        return hash_slices(
            self._content, starts, np.minimum(self._edges[1::2], starts + n_bytes)
        )

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return parent_indices(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        edges = np.append(self._edges, len(self._content))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self._content)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * indices)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Return the words selected by ``mask`` as one space-separated string per text."""
        indices = np.flatnonzero(mask)
        return self._join(indices, np.searchsorted(indices, self.offsets))

    def passages(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return each span of ``sizes[i]`` words from ``starts[i]`` as a space-separated string."""
        return self._join(concat_ranges(starts, sizes), sizes_to_offsets(sizes))

    def _join(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        words = self.take(indices).cast(pa.binary()).view(pa.string())
        return pc.binary_join(to_list_array(words, offsets), " ")
