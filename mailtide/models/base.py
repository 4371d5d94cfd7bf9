"""Base class and shared helpers for incremental models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import DataFrame

from mailtide.functions.labels import CLASSES
from mailtide.functions.vectors import VectorBatch

# Scores or distances within this tolerance are tied. Ties resolve to the lowest index.
TIE_TOLERANCE = 1e-12
# Maximum size of the models broadcast by one job. Model size depends on the number of buckets,
# never on the number of rows.
MAX_BROADCAST_BYTES = 256 << 20

# Runs on executors and returns the predicted output index and a score for each vector.
Scorer = Callable[[VectorBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Model(ABC):
    """Immutable model parameters. Training runs a Spark job and returns a new model."""

    kind: ClassVar[str]
    needs_labels: ClassVar[bool] = True

    rows_seen: int

    def __post_init__(self) -> None:
        if self.nbytes > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"a model of {self.nbytes:,} bytes is too large; use fewer buckets"
            )

    @property
    def nbytes(self) -> int:
        return sum(
            value.nbytes
            for value in vars(self).values()
            if isinstance(value, np.ndarray)
        )

    @property
    def outputs(self) -> Sequence[str]:
        """The labels this model can predict."""
        return CLASSES

    @classmethod
    @abstractmethod
    def untrained(cls, width: int) -> Model:
        """Create an untrained model for feature vectors with ``width`` buckets."""

    @abstractmethod
    def partial_fit(self, df: DataFrame, n_rows: int) -> Model:
        """Train on ``n_rows`` with ``features``, ``label``, ``batch`` and a unique ``draw``."""

    def can_join(self, n_rows: int) -> bool:
        """Return whether batches totaling ``n_rows`` can be merged into one ``partial_fit``.

        The result must be the same as fitting each batch in sequence.
        """
        return False

    @abstractmethod
    def scorer(self) -> Scorer:
        """Return a prediction function that captures only the model state it needs."""

    @abstractmethod
    def to_fields(self) -> dict[str, Any]:
        """Serialize all state except ``rows_seen``, keyed by saved-model table column."""

    @classmethod
    @abstractmethod
    def from_fields(cls, fields: Mapping[str, Any]) -> Model:
        """Restore a model from ``rows_seen`` and the fields returned by :meth:`to_fields`."""


def argmax_with_tolerance(scores: np.ndarray) -> np.ndarray:
    """Return the index of the first score within ``TIE_TOLERANCE`` of each row's maximum."""
    return np.argmax(
        scores >= scores.max(axis=1, keepdims=True) - TIE_TOLERANCE, axis=1
    )
