"""Buffer access and chunking helpers for Arrow string and binary arrays."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes per chunk. Parsing or tokenizing needs many times this much memory.
PIECE_BYTES = 1 << 20


def get_bytes_and_offsets(array: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return a zero-copy view of the array's data buffer and the offsets that delimit its values."""
    array = array.cast(pa.large_binary())
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[array.offset :][: len(array) + 1]
    return data_buffer[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_pieces(
    per_text: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap an element-wise function to run on chunks of at most ``PIECE_BYTES`` plus one text."""

    @wraps(per_text)
    def wrapper(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // PIECE_BYTES)) + 1
        )
        bounds = pairwise([0, *split_points.tolist(), len(texts)])
        return pa.concat_arrays([per_text(texts[start:stop]) for start, stop in bounds])

    return wrapper
