import pytest

from mailtide import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda _: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_train_then_evaluate_then_filter(run, data_root, tmp_path):
    train_path, test_path = (
        data_root / "sf0.001" / f"{name}_lines.parquet" for name in ("train", "test")
    )
    assert "accuracy" in run(
        "train", "nb", "--recorded", train_path, "--out", tmp_path / "train"
    )

    common_args = "--store", tmp_path / "train" / "models", "--recorded", test_path
    report = run("evaluate", "nb_v2", *common_args, "--out", tmp_path / "scores")
    assert "nb_v2" in report and "weighted" in report
    assert run("filter", "nb", *common_args, "--out", tmp_path / "sorted").startswith(
        "spam: "
    )


def test_accepts_saved_models_table_as_store(run, data_root, tmp_path):
    tables = {
        "--store": "saved_models",
        "--stop-words": "stop_words",
        "--recorded": "test_lines",
    }
    options = (
        f"{option}={data_root}/sf0.001/{name}.parquet"
        for option, name in tables.items()
    )
    assert "kmeans_v" in run("evaluate", "kmeans", *options, "--out", tmp_path)


def test_reports_missing_model(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(
            "evaluate",
            "svm_v7",
            "--store",
            tmp_path,
            "--text",
            tmp_path,
            "--out",
            tmp_path,
        )
    assert "no complete saved model named svm_v7" in capsys.readouterr().err


def test_shows_last_rows_of_long_history(spark, capsys):
    cli._show(spark.range(1000, 1300).toDF("tick"), ["tick"])
    output = capsys.readouterr().out
    assert "1000" not in output and output.index("1298") < output.index("1299")
