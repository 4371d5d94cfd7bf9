"""Test streaming restarts, failures and arbitrary micro-batch boundaries using synthetic mail."""

import os
import random
from collections import Counter
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from mailtide.functions.features import FeatureSettings
from mailtide.models import LinearSvm
from mailtide.sources.files import HadoopFileSystem
from mailtide.sources.lines import (
    read_parquet_stream,
    read_socket_stream,
    read_text_stream,
)
from mailtide.sources.model_store import ModelVersion, pin_model_versions
from mailtide.streaming.corrections import UpsertTrainer
from mailtide.streaming.evaluator import ACCURACY, Evaluator, RefreshingEvaluator
from mailtide.streaming.frequent_terms import FrequentTerms
from mailtide.streaming.landing import RecordLandingJob, SpamFilter
from mailtide.streaming.trainer import Trainer
from mailtide.streaming.verdicts import PredictionUpserter
from tests.datasets import deliver, envelope, line
from tests.helpers import rows

SETTINGS = FeatureSettings(n_buckets=32)
# Classifies any message with at least one term as spam.
ANY_TERM_SPAM_MODEL = ModelVersion(LinearSvm(1, np.ones(32), -0.5), 1, SETTINGS)
SPAM = ("s", "prize", "spam")
HAM = ("s", "", "ham")
MISSED_SPAM = ("s", "", "spam")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def stream(spark, inbox):
    return read_parquet_stream(spark, str(inbox), maxFilesPerTrigger=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that injects one failure before publishing a path with a given suffix."""
    original_publish = HadoopFileSystem.publish
    suffixes = []

    def publish_or_fail(fs, staging_path, path):
        if suffixes and path.endswith(suffixes[0]):
            raise OSError(f"lost before {suffixes.pop()}")
        original_publish(fs, staging_path, path)

    monkeypatch.setattr(HadoopFileSystem, "publish", publish_or_fail)
    return suffixes.append


def make_mail_lines(*ticks):
    words = {
        "spam": ["prize", "cash", "win", "now"],
        "ham": ["agenda", "notes", "lunch", "now"],
    }
    lines = []
    for tick in ticks:
        rng = random.Random(tick)
        for index, label in enumerate(rng.choices(list(words), k=12)):
            record = ("s", " ".join(rng.choices(words[label], k=5)), label)
            lines.append(line(100 * tick + index, tick + index / 20, envelope(record)))
    return lines


def write_lines(source_dir, mtime, records):
    """Write records to a text file with the given modification time, in epoch seconds."""
    (source_dir / "_draft").write_text("\n".join(map(envelope, records)))
    os.utime(source_dir / "_draft", (mtime, mtime))
    (source_dir / "_draft").rename(source_dir / f"{mtime}.txt")


def assert_same_training(actual, expected, kinds):
    for kind in kinds:
        metrics = (
            rows(job.metrics(kind).drop("version_no")) for job in (actual, expected)
        )
        np.testing.assert_allclose(*metrics)
        weights = (
            job.store.latest(kind).model.to_fields()["weights"]
            for job in (actual, expected)
        )
        np.testing.assert_allclose(*weights)


def test_training_is_independent_of_row_order_and_batching(
    spark, tmp_path, inbox, stream, folder
):
    lines = make_mail_lines(1, 2, 4) + make_mail_lines(2)[:3] * 5
    kinds = ["nb", "svm", "mlp", "kmeans"]
    deliver(tmp_path / "whole", lines)
    baseline = Trainer(spark, str(tmp_path / "unbroken"), SETTINGS, kinds)
    baseline.drain(read_parquet_stream(spark, str(tmp_path / "whole")))

    random.Random(0).shuffle(lines)
    deliver(inbox, lines[:20])
    deliver(inbox, [])
    deliver(inbox, lines[20:])
    assert_same_training(
        Trainer(spark, folder, SETTINGS, kinds).drain(stream), baseline, kinds
    )


def test_training_recovers_from_failure_at_each_write(
    spark, tmp_path, inbox, stream, folder, fail_once
):
    deliver(inbox, [*make_mail_lines(1, 2, 3), line(0, 1, "broken")])
    baseline = Trainer(spark, str(tmp_path / "unbroken"), SETTINGS, ["mlp"]).drain(
        stream
    )
    for path in (
        "features/epoch=0",
        "quarantine/epoch=0",
        "mlp_v2.parquet",
        "version-2.parquet",
    ):
        fail_once(path)
        with pytest.raises(
            (OSError, StreamingQueryException), match=f"lost before {path}"
        ):
            Trainer(spark, folder, SETTINGS, ["mlp"]).drain(stream)
    resumed = Trainer(spark, folder, SETTINGS, ["mlp"]).drain(stream)
    assert_same_training(resumed, baseline, ["mlp"])
    assert resumed.store.version_numbers("mlp") == [1, 2, 3]
    assert rows(resumed.quarantine.read()) == [(0, 1, None, "bad_line", "broken")]


def test_ticks_split_across_two_runs_match_single_run(
    spark, tmp_path, inbox, stream, folder
):
    lines = make_mail_lines(1, 2) + make_mail_lines(2)[:1] * 20
    kinds = ["nb", "svm", "mlp", "kmeans"]
    for half in (lines[::2], lines[1::2]):
        deliver(inbox, half)
        restarted = Trainer(spark, folder, SETTINGS, kinds).drain(stream)
    baseline = Trainer(spark, str(tmp_path / "unbroken"), SETTINGS, kinds).drain(stream)
    assert_same_training(restarted, baseline, kinds)
    assert rows(restarted.quarantine.read()) == []


def test_corrections_apply_in_arrival_order_regardless_of_read_order(
    spark, inbox, stream, folder
):
    invalid_record = ("s", "prize", "junk")
    batches = [
        [line(1, 1, envelope(SPAM, SPAM)), line(1, 3, envelope(invalid_record))],
        [
            line(1, 2, envelope(HAM)),
            line(1, 2.5, '{"1": null}'),
            line(1, 4, envelope(invalid_record, HAM)),
        ],
    ]
    for lines in batches:
        deliver(inbox, lines)
        job = UpsertTrainer(spark, folder, SETTINGS).drain(stream)
    assert rows(
        job.metrics("nb").filter("n_joined + n_left > 0").drop("version_no")
    ) == [
        (1, "1", 2, 2.0, 2, 0),
        (2, "0", 1, 0.0, 1, 0),
        (2, "1", 1, 1.0, 0, 1),
        (3, "0", 0, 0.0, 0, 1),
        (4, "0", 1, 0.0, 1, 0),
        (4, "1", 0, 0.0, 0, 1),
    ]


def test_late_data_triggers_retraining_from_affected_tick(
    spark, inbox, stream, folder, fail_once
):
    deliver(
        inbox,
        [
            *make_mail_lines(1, 4),
            line(0, 2, "{}"),
            line(0, 3, envelope(("s", "m", "junk"))),
        ],
    )
    Trainer(spark, folder, SETTINGS, ["nb"]).drain(stream)
    deliver(inbox, make_mail_lines(3))
    fail_once("nb_v4.parquet")
    with pytest.raises(OSError, match="lost before"):
        Trainer(spark, folder, SETTINGS, ["nb"]).drain(stream)
    for _ in range(2):
        trainer = Trainer(spark, folder, SETTINGS, ["nb"]).drain(stream)
        history = trainer.metrics("nb").select("version_no", "tick", "rows_seen")
        assert rows(history) == [(1, 1, 9), (3, 3, 18), (4, 4, 27)]
    assert rows(trainer.quarantine.read().select("reason")) == [("unknown_label",)]
    with pytest.raises(ValueError, match="other feature settings"):
        Trainer(spark, folder, FeatureSettings(n_buckets=16), ["nb"])


def test_evaluator_refreshes_model_from_running_trainer(
    spark, tmp_path, inbox, stream, folder
):
    def write_and_train(mtime, records):
        write_lines(source_dir, mtime, records)
        write_lines(source_dir, mtime + 1, [MISSED_SPAM])
        training_query.processAllAvailable()

    def create_evaluator():
        scores_dir = str(tmp_path / "scores")
        return RefreshingEvaluator(
            spark, scores_dir, trainer.store, "nb", [ACCURACY], patience=0
        )

    (source_dir := tmp_path / "feed").mkdir()
    trainer = Trainer(spark, folder, SETTINGS, ["nb"])
    with pytest.raises(LookupError):
        create_evaluator()
    with ExitStack() as stack:
        training_query = trainer.start(read_text_stream(spark, str(source_dir)))
        stack.callback(training_query.stop)
        write_and_train(1, [HAM] * 5)
        evaluator = create_evaluator()
        scoring_query = evaluator.start(stream)
        stack.callback(scoring_query.stop)
        deliver(inbox, [line(0, 0, envelope(SPAM))])
        scoring_query.processAllAvailable()
        write_and_train(2.5, [SPAM] * 49)
        deliver(inbox, [line(0, 1, envelope(SPAM))])
        scoring_query.processAllAvailable()
        assert training_query.isActive and scoring_query.isActive
    assert rows(trainer.metrics("nb").select("version_no", "rows_seen")) == [
        (1, 4),
        (2, 44),
    ]
    summary_df = evaluator.summary(ACCURACY)
    assert rows(summary_df) == [("nb_v1", 0, 1, 0, 0.0), ("nb_v2", 1, 1, 1, 1.0)]


def test_evaluation_merges_split_tick_across_failures(
    spark, inbox, stream, folder, fail_once
):
    def run_evaluator(version):
        return Evaluator(
            spark, folder, pin_model_versions(spark, folder, version), [ACCURACY]
        ).drain(stream)

    deliver(
        inbox, [line(1, 1, envelope(SPAM, MISSED_SPAM)), line(2, 9000, envelope(HAM))]
    )
    run_evaluator(ANY_TERM_SPAM_MODEL)
    deliver(
        inbox, [line(3, 1.5, envelope(HAM, HAM)), line(4, 2, "{}"), line(5, 3, None)]
    )
    newer_version = ModelVersion(LinearSvm.untrained(32), 2, SETTINGS)
    for path in ("counts/epoch=1", "accuracy/epoch=1"):
        fail_once(path)
        with pytest.raises(StreamingQueryException, match=f"lost before {path}"):
            run_evaluator(newer_version)
    for _ in range(2):
        summary_df = run_evaluator(newer_version).summary(ACCURACY)
        assert rows(summary_df) == [
            ("svm_v1", 1, 4, 3, 0.75),
            ("svm_v1", 9000, 1, 1, 1.0),
        ]


def test_spam_filter_routes_each_record_exactly_once(
    spark, inbox, stream, folder, fail_once
):
    deliver(inbox, [line(1, 1, envelope(SPAM, HAM))] * 2)
    fail_once("ham/epoch=0")
    with pytest.raises(StreamingQueryException):
        SpamFilter(spark, folder, ANY_TERM_SPAM_MODEL).drain(stream)
    job = SpamFilter(spark, folder, ANY_TERM_SPAM_MODEL).drain(stream)
    assert rows(job.spam.read()) == [(1, 1, "0", "s", "prize", "1", 0.5)] * 2
    assert rows(job.ham.read()) == [(1, 1, "1", "s", "", "0", -0.5)] * 2


def test_strict_mode_writes_no_records_from_invalid_batch(spark, inbox, stream, folder):
    deliver(inbox, [line(1, 1, envelope(SPAM, ("s", None, "ham")))])
    job = RecordLandingJob(spark, folder, strict=True)
    with pytest.raises(StreamingQueryException, match="bad_field"):
        job.drain(stream)
    assert rows(job.records.read()) == []


@pytest.mark.parametrize("step", [1, -1])
def test_upsert_keeps_latest_valid_record_in_any_batch_order(
    spark, inbox, stream, folder, step
):
    batches = [
        [
            line(1, 5, envelope(SPAM)),
            line(2, 1, envelope(SPAM)),
            line(2**40, 1, envelope(HAM)),
        ],
        [
            line(1, 4, envelope(HAM, HAM)),
            line(2, 1, envelope(HAM)),
            line(2**40, 2, '{"0": null}'),
        ],
    ]
    for lines in batches[::step]:
        deliver(inbox, lines)
        job = PredictionUpserter(spark, folder, ANY_TERM_SPAM_MODEL).drain(stream)
    assert rows(job.verdicts().drop("arrival_us", "digest")) == [
        (1, "0", 5, "1", "1", 2),
        (1, "1", 4, "0", "0", 1),
        (2**40, "0", 1, "0", "0", 1),
        (2, "0", 1, "1", "1", 2),
    ]


def test_frequent_terms_bounds_state_size_and_count_error(spark, inbox, stream, folder):
    rng = np.random.default_rng(0)
    exact_counts = Counter()
    rare_term_ids = np.arange(1000, 2000)
    for term_ids in (rare_term_ids, rng.zipf(1.3, 3000), rng.zipf(1.3, 3000) + 20):
        terms = [f"t{term_id}" for term_id in term_ids]
        exact_counts.update(terms)
        deliver(inbox, [line(1, 1, envelope(("s", " ".join(terms), "spam")))])
        job = FrequentTerms(spark, folder, SETTINGS, error=0.01).drain(stream)
    actual = job.frequent(share=0.02).collect()
    assert {term for term, n in exact_counts.items() if n >= 140} <= {
        row.term for row in actual
    }
    assert all(
        row.class_total == 7000 and exact_counts[row.term] >= 70 for row in actual
    )
    assert all(0 <= exact_counts[row.term] - row.occurrences <= 70 for row in actual)
    assert job.state().count() < 100 < len(exact_counts)


def test_all_sources_have_same_schema(spark, inbox, stream):
    # The socket source is lazy: it does not connect until a query starts.
    for source_df in (
        read_text_stream(spark, str(inbox)),
        read_socket_stream(spark, "feed.invalid", 1),
    ):
        assert source_df.isStreaming and source_df.dtypes == stream.dtypes
