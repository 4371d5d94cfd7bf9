"""Literal column helpers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length, avoiding the per-element JVM call made by ``lit``."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
