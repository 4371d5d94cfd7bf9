"""Model persistence: a table with one row per model version, and a store that appends to it."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from mailtide.functions.features import FeatureSettings
from mailtide.models import STORED_TYPES, Model
from mailtide.operators.frames import arrow_schema
from mailtide.sources.files import HadoopFileSystem

_log = logging.getLogger(__name__)

# The last four columns are optional and are read as null when missing.
MODEL_SCHEMA = """
    model_name string, kind string, version_no int, is_complete boolean, rows_seen bigint,
    counts array<bigint>, weights array<array<double>>, biases array<double>,
    out_weights array<double>, out_bias double,
    optimiser_state array<float>, options string, feature_settings string, notes string
"""
# SQL expression for the L2 norm of all parameters of a saved model.
WEIGHT_NORM = """sqrt(aggregate(concat(flatten(weights), biases, out_weights, array(out_bias)),
                                0d, (total, value) -> total + value * value))"""
_VERSIONS_PER_PAGE = 32


@dataclass(frozen=True)
class ModelVersion:
    """A model, the feature settings it was trained with, and optional JSON-serialisable notes."""

    model: Model
    version_no: int
    settings: FeatureSettings
    notes: dict[str, Any] = field(default_factory=dict)
    given_name: str | None = None

    @property
    def name(self) -> str:
        return self.given_name or version_name(self.model.kind, self.version_no)


def version_name(kind: str, version_no: int) -> str:
    return f"{kind}_v{version_no}"


class ModelTable:
    """Reads a Parquet table of saved models. Partially saved versions are never loaded.

    ``settings`` is the default for rows saved without feature settings. With ``exclusive``, loading
    a version with different settings raises, since it would not match the caller's features.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: FeatureSettings | None = None,
        exclusive: bool = False,
    ):
        self.rows = spark.read.schema(MODEL_SCHEMA).parquet(path)
        self._settings = settings
        self._exclusive = exclusive

    def current(self, *kinds: str) -> list[ModelVersion]:
        """Load the latest complete version of each given kind."""
        names_by_kind = {kind: self.names(kind) for kind in kinds}
        if missing := [kind for kind in kinds if not names_by_kind[kind]]:
            raise LookupError(f"no complete saved model of kind {', '.join(missing)}")
        return self.load(*(names_by_kind[kind][-1] for kind in kinds))

    def names(self, *kinds: str) -> list[str]:
        """Return the names of all complete versions of the given kinds, oldest first."""
        return [
            row.model_name
            for row in self._index
            if row.is_complete and row.kind in kinds
        ]

    def load(self, *names: str) -> list[ModelVersion]:
        if missing := set(names) - set(self.names(*STORED_TYPES)):
            raise LookupError(
                f"no complete saved model named {', '.join(sorted(missing))}"
            )
        table = self.rows.filter(col("model_name").isin(*names)).toArrow()
        versions = (
            _from_row(table.slice(i, 1), self._settings) for i in range(table.num_rows)
        )
        versions_by_name = {version.name: version for version in versions}
        for name, version in versions_by_name.items():
            if self._exclusive and version.settings != self._settings:
                raise ValueError(f"{name} was trained with other feature settings")
        return [versions_by_name[name] for name in names]

    def pages(self, *kinds: str) -> Iterator[list[ModelVersion]]:
        """Yield all complete versions of the given kinds in pages of bounded size."""
        names = self.names(*kinds)
        for start in range(0, len(names), _VERSIONS_PER_PAGE):
            yield self.load(*names[start : start + _VERSIONS_PER_PAGE])

    def next_version_no(self, kind: str) -> int:
        """Return the highest version number plus one, counting incomplete versions too."""
        return (
            max((row.version_no for row in self._index if row.kind == kind), default=0)
            + 1
        )

    @cached_property
    def _index(self) -> list[Row]:
        """One metadata row per version, so parameters are read only for requested versions."""
        return sorted(
            self.rows.select(
                "version_no", "model_name", "kind", "is_complete"
            ).collect()
        )


class ModelStore:
    """Stores one Parquet file per version in a folder that can be read as a model table.

    Versions are immutable and are committed by rename once fully written. With ``keep_last``,
    older versions are deleted, but only those saved by this instance.
    """

    def __init__(self, spark: SparkSession, folder: str, keep_last: int | None = None):
        self.folder = folder
        self._spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self._keep_last = keep_last
        self._own_paths: dict[str, list[str]] = {}

    def table(self) -> ModelTable:
        """Return a table of all versions saved so far."""
        self._files.make_folder(self.folder)
        return ModelTable(self._spark, self.folder)

    def kinds(self) -> list[str]:
        return sorted({kind for kind, _ in self._entries()})

    def version_numbers(self, kind: str) -> list[int]:
        return sorted(
            number for entry_kind, number in self._entries() if entry_kind == kind
        )

    def has(self, kind: str, version_no: int) -> bool:
        return self._files.exists(self._path(version_name(kind, version_no)))

    def save(self, version: ModelVersion) -> None:
        """Save a version, unless one with the same kind and version number already exists."""
        kind = version.model.kind
        if self.has(kind, version.version_no):
            return
        path = self._path(version_name(kind, version.version_no))
        self._files.publish_table(_to_row(version), path)
        saved_paths = self._own_paths.setdefault(kind, [])
        saved_paths.append(path)
        if self._keep_last and len(saved_paths) > self._keep_last:
            self._files.discard(saved_paths.pop(0))

    def add(self, model: Model, settings: FeatureSettings) -> ModelVersion:
        """Save a model under the next version number for its kind."""
        version = ModelVersion(
            model, max(self.version_numbers(model.kind), default=0) + 1, settings
        )
        self.save(version)
        return version

    def load(self, name: str) -> ModelVersion:
        """Load a version by name, for example ``svm_v3``."""
        if not self._files.exists(self._path(name)):
            raise LookupError(f"no saved model named {name} in {self.folder}")
        return _from_row(
            self._spark.read.schema(MODEL_SCHEMA).parquet(self._path(name)).toArrow()
        )

    def latest(self, kind: str) -> ModelVersion | None:
        version_numbers = self.version_numbers(kind)
        return (
            self.load(version_name(kind, version_numbers[-1]))
            if version_numbers
            else None
        )

    def successor(self, version: ModelVersion) -> ModelVersion:
        """Return the latest consecutive version from ``version``, avoiding a directory listing."""
        kind = version.model.kind
        number = version.version_no
        if not self.has(kind, number):
            return self.latest(kind) or version
        while self.has(kind, number + 1):
            number += 1
        return (
            version
            if number == version.version_no
            else self.load(version_name(kind, number))
        )

    def _entries(self) -> Iterator[tuple[str, int]]:
        for name in self._files.names(self.folder):
            kind, _, number = name.removesuffix(".parquet").rpartition("_v")
            if number.isdigit():
                yield kind, int(number)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def pin_model_versions(
    spark: SparkSession, job_folder: str, *versions: ModelVersion
) -> list[ModelVersion]:
    """Return the job's pinned version of each kind, pinning the given versions on the first run."""
    store = ModelStore(spark, f"{job_folder}/pinned")
    kinds = [v.model.kind for v in versions]
    if unexpected_kinds := [kind for kind in store.kinds() if kind not in kinds]:
        raise ValueError(
            f"{job_folder} was begun with a model of kind {', '.join(unexpected_kinds)}"
        )

    def pin_version(version: ModelVersion) -> ModelVersion:
        if not (pinned := store.latest(version.model.kind)):
            store.save(version)
        elif pinned.name != version.name:
            _log.warning(
                "%s goes on with %s, not %s", job_folder, pinned.name, version.name
            )
        return pinned or version

    return list(map(pin_version, versions))


def _to_row(version: ModelVersion) -> pa.Table:
    fields = {"out_bias": 0.0, "options": {}} | version.model.to_fields()
    fields |= {
        "model_name": version.name,
        "kind": version.model.kind,
        "version_no": version.version_no,
        "is_complete": True,
        "rows_seen": version.model.rows_seen,
        "options": json.dumps(fields["options"]),
        "feature_settings": version.settings.to_json(),
        "notes": json.dumps(version.notes),
    }
    fields["weights"] = list(fields["weights"])
    schema = arrow_schema(MODEL_SCHEMA)
    return pa.table({name: [fields.get(name, [])] for name in schema.names}, schema)


def _from_row(
    row: pa.Table, default_settings: FeatureSettings | None = None
) -> ModelVersion:
    fields = {name: _to_python(row[name][0]) for name in row.column_names}
    fields["options"] = json.loads(fields["options"] or "{}")
    settings_json = fields["feature_settings"]
    return ModelVersion(
        STORED_TYPES[fields["kind"]].from_fields(fields),
        fields["version_no"],
        FeatureSettings.from_json(settings_json) if settings_json else default_settings,
        json.loads(fields["notes"] or "{}"),
        fields["model_name"],
    )


def _to_python(value: pa.Scalar) -> Any:
    """Convert an Arrow scalar to a Python value. Lists and nested lists become NumPy arrays."""
    if not isinstance(value, pa.ListScalar):
        return value.as_py()
    if not value.is_valid:
        return np.zeros(0)
    if isinstance(value.values, pa.ListArray):
        return value.values.flatten().to_numpy().reshape(len(value), -1)
    return value.values.to_numpy()
