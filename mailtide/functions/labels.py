"""Email class labels and label encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, expr, when

from mailtide.functions.literals import array_literal

# Binary class codes and the mapping from raw labels to codes.
HAM, SPAM = "0", "1"
CLASSES = (HAM, SPAM)
LABEL_CODES = {"spam": SPAM, "ham": HAM}

# SQL expressions on the encoded ``label`` and ``prediction`` columns.
IS_SPAM = f"label = '{SPAM}'"
IS_HAM = f"label = '{HAM}'"
HAS_KNOWN_LABEL = f"label in ('{HAM}', '{SPAM}')"
IS_FLAGGED = f"prediction = '{SPAM}'"
_UNKNOWN_LABEL_ERROR = (
    "raise_error(concat_ws(' ', 'cannot learn from the unknown label', label))"
)
CLASS_INDEX = (
    f"case when {IS_HAM} then 0 when {IS_SPAM} then 1 else {_UNKNOWN_LABEL_ERROR} end"
)


def class_index(classes: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``classes``. An unknown label fails the job."""
    position = array_position(array_literal(classes, "string"), col("label"))
    return when(position > 0, position - 1).otherwise(expr(_UNKNOWN_LABEL_ERROR))


def encode_label(raw: Column, codes: Mapping[str, str] = LABEL_CODES) -> Column:
    """Map a raw label to its code by exact match. Unmapped values and nulls pass through."""
    return coalesce(*(when(raw == name, code) for name, code in codes.items()), raw)
