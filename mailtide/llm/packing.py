"""Pack documents into balanced training windows using multiway differencing.

Each piece starts as its own partial partition. The two with the largest load spread are merged by
pairing the fullest windows of one with the emptiest of the other, until one partition remains
(Karmarkar and Karp 1982). If any window exceeds capacity, packing is retried with one more window.
"""

from __future__ import annotations

import heapq
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from mailtide.llm import arrays
from mailtide.llm.corpus import BLOCK_BYTES, DocumentBlocks, documents, share
from mailtide.llm.tokens import Encoder

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.01,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id``, its gapless ``offset`` in that sequence, and the token ``ids``
    (little-endian 32-bit). Blocks of about ``block_bytes`` of text are packed in parallel, so
    sequence ids are unique but not consecutive. A document is split every ``capacity`` tokens, and
    elsewhere only if its block would exceed the minimum sequence count by more than the
    ``max_padding`` fraction.

    A null or empty text encodes to ``end_id`` alone. Rows with the same ``doc_id`` are all packed,
    and ties are broken by id and text. Rows with a null id are dropped, other columns are ignored,
    and empty input returns no rows.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("capacity must be positive, and max_padding not negative")
    blocks = DocumentBlocks.of_texts(
        documents(docs), block_bytes, min_bytes=block_bytes
    )
    encoder = share(docs.sparkSession, Encoder(tokenizer_path, end_id))
    return blocks.map(
        partial(_pack_block, encoder, capacity, max_padding, blocks.count), PIECE_SCHEMA
    )


class Pieces(NamedTuple):
    """Document pieces and their assigned windows, ordered by document and start offset."""

    doc: np.ndarray
    start: np.ndarray
    size: np.ndarray
    window: np.ndarray


def plan_windows(lengths: np.ndarray, capacity: int, max_padding: float) -> Pieces:
    """Assign pieces to windows, adding windows until all fit or the padding limit is reached."""
    doc, start, size = arrays.cut(lengths, capacity)
    is_full = size == capacity
    min_windows = -(-int(size.sum()) // capacity)
    n_full = np.count_nonzero(is_full)
    pieces = Pieces(doc, start, size, np.cumsum(is_full) - 1)
    for n_windows in range(min_windows, int(min_windows * (1 + max_padding)) + 1):
        pieces.window[~is_full] = (
            partition_by_differencing(size[~is_full], n_windows - n_full) + n_full
        )
        loads = np.bincount(pieces.window, size, n_windows).astype(np.int64)
        if loads.max(initial=0) <= capacity:
            return pieces
    return _redistribute_overflow(pieces, capacity - loads)


def _redistribute_overflow(pieces: Pieces, free_space: np.ndarray) -> Pieces:
    """Move overflow from each window's longest pieces to the windows with the most free space."""
    assignments = []
    for doc, start, size, window in sorted(zip(*pieces), key=lambda piece: -piece[2]):
        while size and free_space[window] < 0:
            target = free_space.argmax()
            n_moved = min(size, -free_space[window], free_space[target])
            size -= n_moved
            free_space[[window, target]] += n_moved, -n_moved
            assignments.append((doc, start + size, n_moved, target))
        if size:
            assignments.append((doc, start, size, window))
    return Pieces(*np.array(sorted(assignments)).T)


def partition_by_differencing(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """Return each piece's window index in a balanced partition into at most ``n_windows``.

    A partial partition lists only its non-empty windows, in ascending order of load. Each is packed
    into one integer: a representative piece index in the low 32 bits and the load in the high bits.
    """
    heap = [
        (-size, piece, [size << 32 | piece])
        for piece, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        overlap = max(len(left) + len(right) - n_windows, 0)
        for i, window in enumerate(reversed(right[:overlap])):
            merges.append((window & 0xFFFFFFFF, left[i] & 0xFFFFFFFF))
            left[i] += window >> 32 << 32
        left += right[overlap:]
        left.sort()
        spread = (left[-1] >> 32) - (left[0] >> 32 if len(left) == n_windows else 0)
        heapq.heappush(heap, (-spread, tiebreaker, left))
    roots = list(range(len(sizes)))
    for piece, parent in reversed(merges):
        roots[piece] = roots[parent]
    return np.unique(roots, return_inverse=True)[1]


def _pack_block(
    encoder: Broadcast,
    capacity: int,
    max_padding: float,
    n_blocks: int,
    block: int,
    rows: pa.Table,
) -> pa.Table:
    token_ids, lengths = encoder.value.encode(rows["text"])
    doc, start, size, window = plan_windows(lengths, capacity, max_padding)
    order = np.argsort(window, kind="stable")
    block_offsets = arrays.sizes_to_offsets(size[order])[:-1]
    offset = np.empty_like(size)
    offset[order] = block_offsets - np.maximum.accumulate(
        block_offsets * arrays.run_start_mask(window[order])
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(doc),
            "start": start,
            "length": size,
            "doc_tokens": lengths[doc],
            "sequence_id": window * n_blocks + block,
            "offset": offset,
            "ids": arrays.to_binary_array(
                token_ids.astype("<u4", copy=False), arrays.sizes_to_offsets(size)
            ),
        }
    )
