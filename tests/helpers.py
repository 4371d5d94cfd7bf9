from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from mailtide import plans
from mailtide.functions.vectors import VectorBatch

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in iter_modules(plans.__path__, f"{plans.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def run_jobs(
    spark: SparkSession, data_dir: Path, names: Iterable[str]
) -> dict[str, Future]:
    """Return a future with each job's Arrow result or error. Small jobs run faster concurrently."""

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def make_sorted_result_getter(
    futures: dict[str, Future],
) -> Callable[..., pd.DataFrame]:
    """Build a function that returns a named job's result, sorted by the given columns."""

    def get_result(name: str, *sort_cols: str) -> pd.DataFrame:
        return (
            futures[name]
            .result()
            .to_pandas()
            .sort_values(list(sort_cols), ignore_index=True)
        )

    return get_result


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(f"create view {path.stem} as from '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    sorted_dfs = (table.sort_by(sort_keys).to_pandas() for table in (actual, expected))
    pd.testing.assert_frame_equal(*sorted_dfs, rtol=1e-9, atol=1e-11)


def rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def inject_task_failures(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def to_vectors(matrix: np.ndarray) -> VectorBatch:
    row_indices, col_indices = np.nonzero(matrix)
    offsets = np.searchsorted(row_indices, np.arange(len(matrix) + 1))
    return VectorBatch(offsets, col_indices, matrix[row_indices, col_indices])


def make_training_df(
    spark: SparkSession, features: Iterable, labels: Iterable = 0, batches: Iterable = 0
) -> DataFrame:
    """Build a training DataFrame whose ``draw`` column is the row index in ``features``."""
    features = np.asarray(features, float)
    columns = {
        "draw": np.arange(len(features)),
        "batch": np.broadcast_to(batches, len(features)),
        "label": np.broadcast_to(labels, len(features)).astype(str),
        "features": to_vectors(features).to_arrow(),
    }
    return spark.createDataFrame(pa.table(columns))


def make_two_class_data(
    n_rows: int, width: int = 64, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate normalized term counts and labels for two overlapping classes."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 2, n_rows)
    rates = np.where(np.arange(width) % 2 == labels[:, np.newaxis], 0.4, 0.1)
    counts = rng.poisson(rates)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), labels
