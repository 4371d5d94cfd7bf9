"""Sparse feature vectors as Spark columns and executor-side batches.

A vector is a plain struct of two arrays, readable from SQL and any Parquet tool. Spark stores,
shuffles and converts arrays element by element, so vectors used only as model input are *packed*:
each array is serialized to a single binary value. Models accept both formats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrays_zip,
    arrow_udf,
    get,
    lit,
    struct,
    transform,
)

from mailtide.functions.buffers import get_bytes_and_offsets

VECTOR_TYPE = "struct<indices: array<int>, values: array<double>>"
PACKED_TYPE = "struct<indices: binary, values: binary>"

_INDEX, _VALUE = np.dtype("<i4"), np.dtype("<f8")
# With at least this many weight rows, cache-blocked matmul is faster than one pass per row.
_MANY_WEIGHT_ROWS = 16
_BLOCK_VALUES = 1 << 16


def from_dense(values: Column) -> Column:
    """Convert a dense numeric array to a vector with one entry per element."""
    return struct(
        transform(values, lambda _, index: index).alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def pack_vector(vector: Column) -> Column:
    """Convert to the packed format. Chained after ``hashed_features``, both run in one Python call."""

    @arrow_udf(PACKED_TYPE)
    def pack(vectors: pa.Array) -> pa.Array:
        return VectorBatch.from_arrow(vectors).to_packed()

    return pack(vector)


def unpack_vector(vector: Column) -> Column:
    """Convert to the struct-of-arrays format."""

    @arrow_udf(VECTOR_TYPE)
    def unpack(vectors: pa.Array) -> pa.Array:
        return VectorBatch.from_arrow(vectors).to_arrow()

    return unpack(vector)


def vector_entries(vector: Column) -> Column:
    """Convert a vector to an array of ``(bucket, weight)`` structs for use with ``inline``."""
    return arrays_zip(
        vector["indices"].alias("bucket"), vector["values"].alias("weight")
    )


def total(vector: Column) -> Column:
    return aggregate(vector["values"], lit(0.0), lambda acc, x: acc + x)


def squared_length(vector: Column) -> Column:
    return aggregate(vector["values"], lit(0.0), lambda acc, x: acc + x * x)


def vector_argmax(vector: Column) -> Column:
    """Return the index of the maximum value (lowest index on ties), or null for the zero vector."""
    position = array_position(vector["values"], array_max(vector["values"]))
    return get(vector["indices"], position.cast("int") - 1)


@dataclass(frozen=True)
class VectorBatch:
    """NumPy CSR view of an Arrow batch of vectors; row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> VectorBatch:
        indices, values = vectors.flatten()
        if not isinstance(indices, pa.ListArray):
            (index_bytes, byte_offsets), (value_bytes, _) = get_bytes_and_offsets(
                indices
            ), get_bytes_and_offsets(values)
            arrays = np.frombuffer(index_bytes, _INDEX), np.frombuffer(
                value_bytes, _VALUE
            )
            return cls(byte_offsets // _INDEX.itemsize, *arrays)
        offsets = indices.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        offsets = pa.array(self.offsets, pa.int32())
        indices = pa.ListArray.from_arrays(offsets, pa.array(self.indices, pa.int32()))
        values = pa.ListArray.from_arrays(offsets, pa.array(self.values, pa.float64()))
        return pa.StructArray.from_arrays([indices, values], ["indices", "values"])

    def to_packed(self) -> pa.StructArray:
        def to_binary(array: np.ndarray, dtype: np.dtype) -> pa.Array:
            buffers = (self.offsets * dtype.itemsize).astype(np.int32), array.astype(
                dtype
            )
            return pa.Array.from_buffers(
                pa.binary(), len(self), [None, *map(pa.py_buffer, buffers)]
            )

        fields = [to_binary(self.indices, _INDEX), to_binary(self.values, _VALUE)]
        return pa.StructArray.from_arrays(fields, ["indices", "values"])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slice(self, start: int, stop: int) -> VectorBatch:
        offsets = self.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return VectorBatch(
            offsets - offsets[0], self.indices[entries], self.values[entries]
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once for each of its entries."""
        return np.repeat(row_values, np.diff(self.offsets))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row. Empty rows sum to 0."""
        sums = np.zeros(len(self))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(entry_values, self.offsets[nonempty_rows])
        return sums

    def with_values(self, values: np.ndarray) -> VectorBatch:
        return VectorBatch(self.offsets, self.indices, values)

    def group_sums(
        self, group_ids: np.ndarray, n_groups: int, n_features: int
    ) -> np.ndarray:
        """Sum vectors by each row's group ID, returning shape ``(n_groups, n_features)``."""
        flat_indices = (
            self.per_entry(group_ids.astype(np.intp) * n_features) + self.indices
        )
        return np.bincount(flat_indices, self.values, n_groups * n_features).reshape(
            n_groups, n_features
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return dot products with each row of ``weights``, with shape (vectors, weight rows).

        Each product is independent of other vectors, so equal vectors give bit-identical results.
        """
        if len(weights) >= _MANY_WEIGHT_ROWS:
            return self._matrix_product(np.ascontiguousarray(weights.T))
        indices = self.indices.astype(np.intp)
        return np.array(
            [self.row_sums(row[indices] * self.values) for row in weights]
        ).T

    def _matrix_product(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by ``matrix``, batching vectors with equal entry counts in cache-sized blocks."""
        products = np.empty((len(self), matrix.shape[1]))
        row_nnz = np.diff(self.offsets)
        for nnz in np.unique(row_nnz).tolist():
            matching_rows = np.flatnonzero(row_nnz == nnz)
            block_size = _BLOCK_VALUES // (nnz * matrix.shape[1] + 1) + 1
            for row_ids in np.split(
                matching_rows, range(block_size, len(matching_rows), block_size)
            ):
                positions = self.offsets[row_ids, np.newaxis] + np.arange(nnz)
                weights = matrix.take(self.indices[positions], axis=0)
                products[row_ids] = (self.values[positions][:, np.newaxis] @ weights)[
                    :, 0
                ]
        return products

    def dense(self, n_features: int, dtype: type = np.float64) -> np.ndarray:
        matrix = np.zeros((len(self), n_features), dtype)
        matrix[self.per_entry(np.arange(len(self))), self.indices] = self.values
        return matrix
