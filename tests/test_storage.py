from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest

from mailtide.functions.features import FeatureSettings
from mailtide.functions.text import StopWords
from mailtide.models import (
    MODEL_TYPES,
    LinearSvm,
    NaiveBayes,
    OneVsRestSvm,
    SoftmaxNetwork,
)
from mailtide.session import ensure_checkpoint_dir
from mailtide.sources.files import HadoopFileSystem
from mailtide.sources.model_store import (
    WEIGHT_NORM,
    ModelStore,
    ModelTable,
    ModelVersion,
    pin_model_versions,
)
from mailtide.sources.scratch import ScratchDir
from mailtide.sources.sinks import AppendTable, TickTable, route
from tests.helpers import make_training_df, rows, make_two_class_data

SETTINGS = FeatureSettings(StopWords(("a",), ("b", "é")), n_buckets=8)


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_model_save_load_round_trip(spark, tmp_path, kind):
    model = (
        MODEL_TYPES[kind]
        .untrained(8)
        .partial_fit(make_training_df(spark, *make_two_class_data(50, 8)), 50)
    )
    ModelStore(spark, str(tmp_path)).save(ModelVersion(model, 3, SETTINGS, {"tick": 9}))
    loaded = ModelStore(spark, str(tmp_path)).latest(kind)
    assert (loaded.name, loaded.settings, loaded.notes) == (
        f"{kind}_v3",
        SETTINGS,
        {"tick": 9},
    )
    np.testing.assert_equal(vars(loaded.model), vars(model))


@pytest.mark.parametrize("model_type", [OneVsRestSvm, SoftmaxNetwork])
def test_saved_model_preserves_classes_and_shard_size(spark, tmp_path, model_type):
    initial_model = replace(
        model_type.untrained(8, classes=["", "0", "1"]), rows_per_shard=20
    )
    model = initial_model.partial_fit(
        make_training_df(spark, *make_two_class_data(50, 8)), 50
    )
    store = ModelStore(spark, str(tmp_path))
    np.testing.assert_equal(
        vars(store.load(store.add(model, SETTINGS).name).model), vars(model)
    )


def test_pinning_keeps_original_versions_and_rejects_mismatched_kinds(spark, tmp_path):
    old, new = (
        [
            ModelVersion(type_.untrained(8), version_no, SETTINGS)
            for type_ in (LinearSvm, NaiveBayes)
        ]
        for version_no in (1, 2)
    )
    pin_model_versions(spark, str(tmp_path), *old)
    assert [
        version.name for version in pin_model_versions(spark, str(tmp_path), *new)
    ] == ["svm_v1", "nb_v1"]
    with pytest.raises(ValueError, match="kind nb"):
        pin_model_versions(spark, str(tmp_path), new[0])


def test_versions_are_numerically_ordered_and_immutable(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    model = LinearSvm(1, np.array([3.0]), 4.0)
    for version_no in (10, 2):
        store.save(ModelVersion(model, version_no, SETTINGS))
    store.save(ModelVersion(replace(model, rows_seen=99), 10, SETTINGS))
    # Simulate a partial staging file left by an interrupted save.
    (tmp_path / "_draft-0123").write_bytes(b"PAR1 half")

    assert store.latest("svm").name == store.table().current("svm")[0].name == "svm_v10"
    assert store.latest("nb") is None and store.load("svm_v2").version_no == 2
    assert (
        rows(store.table().rows.selectExpr("rows_seen", WEIGHT_NORM)) == [(1, 5.0)] * 2
    )
    assert store.add(model, SETTINGS).version_no == 11
    with pytest.raises(LookupError):
        store.load("svm_v3")


def test_exclusive_model_table_rejects_mismatched_feature_settings(spark, tmp_path):
    ModelStore(spark, str(tmp_path)).add(LinearSvm.untrained(8), SETTINGS)
    (version,) = ModelTable(spark, str(tmp_path), FeatureSettings()).load("svm_v1")
    assert version.settings == SETTINGS
    with pytest.raises(ValueError, match="other feature settings"):
        ModelTable(spark, str(tmp_path), FeatureSettings(), exclusive=True).load(
            "svm_v1"
        )


def test_retention_deletes_only_versions_saved_by_same_store(spark, tmp_path):
    ModelStore(spark, str(tmp_path)).add(LinearSvm.untrained(8), SETTINGS)
    store = ModelStore(spark, str(tmp_path), keep_last=2)
    for _ in range(4):
        store.add(LinearSvm.untrained(8), SETTINGS)
    assert store.version_numbers("svm") == [1, 4, 5]


def test_routing_completes_partially_committed_epoch(spark, tmp_path):
    low, even, empty = (
        AppendTable(spark, f"{tmp_path}/{name}", "id bigint") for name in "abc"
    )
    low.append(spark.range(2), epoch=0)
    for _ in range(2):
        route(spark.range(5), 0, {low: "id < 2", even: "id % 2 = 0", empty: "id > 9"})
    actual = [rows(table.read()) for table in (low, even, empty)]
    assert actual == [[(0,), (1,)], [(0,), (2,), (4,)], []]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b", "c"]


def test_read_newest_returns_latest_run_per_key(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint, part bigint, run int")
    assert rows(table.read_newest("part")) == []
    for run, n_rows in ((1, 4), (2, 1)):
        table.add_run(
            spark.range(n_rows).selectExpr("id", "id div 2 as part", f"{run} as run")
        )
    assert rows(table.read_newest("part").drop("part")) == [(0, 2), (2, 1), (3, 1)]


def test_reading_recent_ticks_skips_old_epochs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(TickTable, "REMEMBERED_EPOCHS", 2)
    table = TickTable(spark, str(tmp_path), "tick bigint")
    for epoch, tick in enumerate([5, 6, 7, 3]):
        table.append(spark.range(tick, tick + 1).toDF("tick"), epoch)
        # Leave epoch 0 untracked to simulate an epoch written by an earlier run.
        assert not epoch or table.note(epoch) == (tick, tick)
    assert table.newest_tick == 7 and rows(table.since(5)) == [(5,), (6,), (7,)]
    assert rows(table.since(6)) == [(6,), (7,)] and rows(table.since(7)) == [(7,)]
    assert all("epoch=2" in path for path in table.since(7).inputFiles())


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_close(spark):
    with ScratchDir(spark) as scratch:
        path = Path(urlparse(scratch.store(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            urlparse(ensure_checkpoint_dir(spark)).path
        )
    assert not path.exists()


def test_unowned_paths_are_never_deleted_or_overwritten(spark, tmp_path):
    (unowned_dir := tmp_path / "theirs").mkdir()
    fs = HadoopFileSystem(spark, str(tmp_path))
    with pytest.raises(PermissionError):
        fs.discard(str(unowned_dir))
    with pytest.raises(FileExistsError):
        fs.publish(fs.fresh_path(str(tmp_path)), str(unowned_dir))
    assert unowned_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
