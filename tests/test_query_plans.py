"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import JOBS

# Expected number of Python evaluation operators in each job's final plan.
EXPECTED_PYTHON_PASSES = {
    "clean_text": 0,
    "stop_word_hits": 0,
    "wire_records": 1,
    "strict_tick_check": 1,
    "message_terms": 1,
    "message_features": 1,
    "hash_collisions": 1,
    "nb_top_features": 1,
    "nb_predict": 1,
    "svm_predict": 1,
    "svm_explain_verdicts": 1,
    "class_report": 1,
    "model_agreement": 1,
    "roc_auc": 1,
    "worst_errors": 1,
    "feature_ablation": 1,
}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        JOBS[name](spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_PYTHON_PASSES)
def test_plan_has_single_scan_and_no_redundant_python_passes(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert (
        plan.count("ArrowEvalPython") + plan.count("MapInArrow")
        == EXPECTED_PYTHON_PASSES[name]
    )
    assert not any(
        slow_op in plan for slow_op in ("BatchEvalPython", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "name", ["message_features", "mlp_predict", "svm_explain_verdicts"]
)
def test_per_mail_jobs_push_down_filters_and_avoid_hash_shuffles(plan_of, name):
    plan = plan_of(name)
    assert "PushedFilters: [IsNotNull(subject)" in plan
    assert "batch_no" not in plan and "hashpartitioning" not in plan


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert "50, Partial" in plan_of("worst_errors")


@pytest.fixture
def writes_of(spark, odd_dir, monkeypatch):
    """Return a function that runs a job and captures the physical plan of each Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    def run_job(name):
        JOBS[name](spark, str(odd_dir))
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run_job


def test_stream_training_writes_vectors_once_without_global_sort(writes_of):
    (landing_plan,) = writes_of("train_nb_stream")
    assert "rangepartitioning" not in landing_plan


def test_equal_batches_sort_keys_and_shuffle_vectors_but_not_text(writes_of):
    keys_plan, vectors_plan = writes_of("multiclass_partial_fit")
    assert re.search(r"rangepartitioning.*\n.*Project \[doc_id#\d+L\]", keys_plan)
    assert "rangepartitioning" not in vectors_plan
    assert vectors_plan.index("REBALANCE") < vectors_plan.index("ArrowEvalPython")


def test_tied_payloads_are_never_range_partitioned(writes_of):
    plans = writes_of("verdict_upsert_stream")
    assert "payload_rank" in plans[-1] and not any(
        "rangepartitioning" in plan for plan in plans
    )
