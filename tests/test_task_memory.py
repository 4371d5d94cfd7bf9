"""Tests that Python worker memory usage stays bounded. All texts and lines are synthetic."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, inline
from pytest import approx, mark

from mailtide.functions import envelopes, features
from mailtide.functions.features import FeatureSettings, hashed_features, term_counts
from mailtide.models import LinearSvm, Network, SoftmaxNetwork, network, sharding
from mailtide.models.multiclass import score_classes
from mailtide.operators.reduction import sum_partitions
from mailtide.sources.catalog import Catalog
from mailtide.sources.model_store import ModelVersion, pin_model_versions
from mailtide.streaming.evaluator import Evaluator
from mailtide.streaming.trainer import Trainer
from tests.datasets import envelope
from tests.helpers import make_training_df, make_two_class_data

MB = 1 << 20
ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_max_batch_bytes(spark):
    """Return the size in bytes of the largest Arrow batch when a task reads 20 MB of text."""

    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "repeat('x', 10000 + int(id)) as text"
    )
    return (
        texts_df.mapInArrow(get_batch_sizes, "size bigint")
        .agg(F.max("size"))
        .first()[0]
    )


def test_long_texts_are_tokenized_in_bounded_chunks(spark, monkeypatch):
    original_find_terms = features.find_terms

    def checked_find_terms(texts, stop_words):
        assert texts.nbytes < 1.5 * MB
        return original_find_terms(texts, stop_words)

    monkeypatch.setattr(features, "find_terms", checked_find_terms)
    text = expr("repeat(concat('word', nullif(id, 7), ' '), 10000)")
    settings = FeatureSettings()
    columns = hashed_features(text, settings), term_counts(text, settings)
    rows = spark.range(0, 50, 1, 1).select(*columns).collect()
    counts = [[(term.term, term.occurrences) for term in terms] for _, terms in rows]
    assert counts == [[] if n == 7 else [(f"word{n}", 10000)] for n in range(50)]
    for (indices, values), terms in rows:
        assert (indices, values) == (
            [term.bucket for term in terms],
            [1.0] * len(terms),
        )


def test_catalog_limits_arrow_batch_size(spark):
    assert measure_max_batch_bytes(Catalog(spark.newSession(), "mail").spark) < 5 * MB


def test_catalog_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_CONF_KEY, 10 * MB)
    assert 9 * MB < measure_max_batch_bytes(Catalog(session, "mail").spark) < 11 * MB


def test_long_lines_are_decoded_in_bounded_chunks(spark, monkeypatch):
    original_members = envelopes._members

    def checked_members(payload, decoder):
        decoder.n_bytes = getattr(decoder, "n_bytes", 0) + len(payload)
        assert decoder.n_bytes < 1.5 * MB
        return original_members(payload, decoder)

    monkeypatch.setattr(envelopes, "_members", checked_members)
    payload = format_string(envelope(("%d", "x" * 100_000, "ham")), "id")
    records_df = spark.range(0, 30, 1, 1).select(
        inline(envelopes.parse_envelope(payload))
    )
    actual = records_df.selectExpr("int(subject)", "length(message)").collect()
    assert actual == [(n, 100_000) for n in range(30)]


def test_trainer_limits_arrow_batch_size(spark, tmp_path):
    trainer = Trainer(spark.newSession(), str(tmp_path), FeatureSettings(), ["nb"])
    assert measure_max_batch_bytes(trainer.spark) < 5 * MB


def test_task_buffers_complete_shards_within_memory_limit(spark):
    def count_spam(initial_params, shards):
        assert shards.features.nbytes < 5 * MB
        assert set(np.diff(shards.offsets)) == {100}
        return np.add.reduceat(shards.classes, shards.offsets[:-1])[:, np.newaxis]

    df = make_training_df(
        spark, np.ones((4000, 800)), (np.arange(4000) < 1000).astype(int)
    )
    mean = sharding.run_averaged_pass(
        df, 4000, 100, ["0", "1"], np.zeros(1), count_spam
    )
    assert mean == approx([25])


def test_linear_model_is_independent_of_shard_buffer_size(spark, monkeypatch):
    df = make_training_df(spark, *make_two_class_data(610))
    model = replace(LinearSvm.untrained(64), rows_per_shard=50)
    expected = model.partial_fit(df, 610)
    monkeypatch.setattr(sharding, "_HELD_BYTES", 1)
    actual = model.partial_fit(df, 610)
    assert [*actual.weights, actual.intercept] == [
        *expected.weights,
        expected.intercept,
    ]


def test_partial_sums_are_aggregated_incrementally(spark, monkeypatch):
    df = spark.range(0, 16, 1, 16)
    n_tasks = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(df).mapInArrow

    def traced_map(input_df, func, schema):
        def run_with_memory_check(batches):
            tracemalloc.start()
            results, (_, peak) = list(func(batches)), tracemalloc.get_traced_memory()
            tracemalloc.stop()
            assert peak < 32 * MB
            n_tasks.add(len(results))
            return iter(results)

        return original_map_in_arrow(input_df, run_with_memory_check, schema)

    def count_rows(batches):
        return np.full(MB // 2, float(sum(batch.num_rows for batch in batches)))

    monkeypatch.setattr(type(df), "mapInArrow", traced_map)
    assert (sum_partitions(df, count_rows, np.zeros(MB // 2)) == 16).all()
    assert n_tasks.value == 16 + 1


def test_multiclass_model_copies_count_towards_task_memory_limit(spark):
    def copy_per_shard(initial_params, shards):
        copies = np.tile(initial_params, (len(shards.offsets) - 1, 1, 1))
        assert copies.nbytes < 5 * MB
        return copies

    df = make_training_df(spark, np.ones((64, 1)))
    params = np.ones((4097, 32))
    assert (
        sharding.run_averaged_pass(df, 64, 1, ["0"], params, copy_per_shard) == params
    ).all()


def test_evaluator_limits_arrow_batch_size(spark, tmp_path):
    session = spark.newSession()
    base_dir = str(tmp_path)
    models = pin_model_versions(
        session, base_dir, ModelVersion(LinearSvm.untrained(4096), 1, FeatureSettings())
    )
    assert measure_max_batch_bytes(Evaluator(session, base_dir, models).spark) < 5 * MB


def test_resumed_network_training_is_independent_of_shard_buffer_size(
    spark, monkeypatch
):
    df = make_training_df(spark, *make_two_class_data(610))
    model = replace(Network.untrained(64, units=4), rows_per_shard=50).partial_fit(
        df, 610
    )
    expected = model.partial_fit(df, 610)
    monkeypatch.setattr(sharding, "_HELD_BYTES", 1)
    actual = model.partial_fit(df, 610)
    assert np.array_equal(actual.parameters, expected.parameters)
    assert np.array_equal(actual.optimiser_state, expected.optimiser_state)


def test_network_trains_on_large_shards_in_bounded_chunks(spark, monkeypatch):
    original_descend = network.descend
    n_rows = spark.sparkContext.accumulator(0)

    def checked_descend(initial_state, shards, **kwargs):
        assert shards.features.nbytes < 10 * MB
        n_rows.add(len(shards.classes))
        return original_descend(initial_state, shards, **kwargs)

    monkeypatch.setattr(network, "descend", checked_descend)
    df = make_training_df(spark, np.ones((3000, 800)), np.arange(3000) % 3)
    model = SoftmaxNetwork.untrained(800, units=4, classes=["0", "1", "2"])
    assert model.partial_fit(df, 3000).steps == 15
    assert n_rows.value == 3000


@mark.parametrize("arrow_rows", [1, 70, 200, 333])
def test_network_is_independent_of_shard_chunk_boundaries(
    spark, monkeypatch, arrow_rows
):
    examples = *make_two_class_data(2100), np.repeat([0, 1, 2, 3], [900, 2, 400, 798])
    model = replace(Network.untrained(64, units=4), rows_per_shard=1050)
    expected = model.partial_fit(make_training_df(spark, *examples), 2100)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", arrow_rows)
    session.conf.set(ARROW_BATCH_CONF_KEY, arrow_rows * 200)
    monkeypatch.setattr(sharding, "_HELD_BYTES", 1)
    actual = model.partial_fit(make_training_df(session, *examples), 2100)
    assert actual.steps == 3 + 1 + 1 + 2
    assert np.array_equal(actual.parameters, expected.parameters)
    assert np.array_equal(actual.optimiser_state, expected.optimiser_state)


def test_hashing_and_class_scoring_share_one_python_worker(spark, capsys):
    vector = hashed_features(expr("concat('word', id)"), FeatureSettings(n_buckets=64))
    model = SoftmaxNetwork.untrained(64, units=4, classes=["a", "b", "c"])
    scored_df = score_classes(
        spark.range(5).withColumn("features", vector), {"mlp": model}
    )
    class_scores_df = scored_df.select("id", "class_label", "score")
    class_scores_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sum(row.score for row in class_scores_df.collect()) == approx(5)
