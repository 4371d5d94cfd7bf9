"""Test jobs against independent SQL reference queries on edge-case and empty tables."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from mailtide.plans import sql
from tests.datasets import copy_tables, deliver
from tests.helpers import JOBS, assert_same_table, run_jobs, run_sql


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    return run_jobs(spark, odd_dir, sql.list_job_names())


@pytest.fixture(scope="module")
def on_no_rows(spark, empty_dir):
    return run_jobs(spark, empty_dir, JOBS)


@pytest.mark.parametrize("name", sql.list_job_names())
def test_job_matches_reference_sql(name, on_odd_rows, odd_dir):
    actual = on_odd_rows[name].result()
    assert actual.num_rows
    assert_same_table(actual, run_sql(sql.load_job_sql(name), odd_dir))


@pytest.mark.parametrize("name", sql.list_job_names())
def test_job_matches_reference_sql_on_empty_input(name, on_no_rows, empty_dir):
    assert_same_table(
        on_no_rows[name].result(), run_sql(sql.load_job_sql(name), empty_dir)
    )


@pytest.mark.parametrize(
    "name", ["nb_test_curve", "nb_cross_validation", "model_version_scores"]
)
def test_job_matches_reference_sql_with_paginated_models(
    name, spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("mailtide.models.bayes_by_batch._BUCKETS_PER_PAGE", 4 * 4096)
    monkeypatch.setattr("mailtide.sources.model_store._VERSIONS_PER_PAGE", 3)
    actual = JOBS[name](spark, str(odd_dir)).toArrow()
    assert_same_table(actual, run_sql(sql.load_job_sql(name), odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "nb_resume_saved",
        "majority_vote_archive",
        "ingest_stream_to_table",
        "validate_mails",
    ],
)
def test_rerun_with_same_output_dir_is_idempotent(name, spark, odd_dir, tmp_path):
    JOBS[name](spark, str(odd_dir), out=str(tmp_path))
    actual = JOBS[name](spark, str(odd_dir), out=str(tmp_path)).toArrow()
    assert_same_table(actual, run_sql(sql.load_job_sql(name), odd_dir))


@pytest.mark.parametrize("name", ["validate_mails", "wire_rejects", "labeled_features"])
def test_rerun_with_new_input_rows_outputs_each_row_once(
    name, spark, odd_dir, tmp_path
):
    subset_dir = copy_tables(odd_dir, tmp_path, lambda _, rows: rows[::2])
    output_dir = str(tmp_path / "out")
    JOBS[name](spark, str(subset_dir), out=output_dir)
    actual = JOBS[name](spark, str(odd_dir), out=output_dir).toArrow()
    assert_same_table(actual, run_sql(sql.load_job_sql(name), odd_dir))


@pytest.mark.parametrize("name", sorted(JOBS.keys() - set(sql.list_job_names())))
def test_job_without_reference_sql_handles_empty_input(name, on_no_rows):
    saved_centre_row_counts = {"kmeans_partial_fit": 2 * 4096, "kmeans_converge": 2}
    assert on_no_rows[name].result().num_rows == saved_centre_row_counts.get(name, 0)
