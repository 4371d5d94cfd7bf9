"""Train, evaluate and apply spam filters on a stream of JSON lines."""

from __future__ import annotations

import argparse
import logging
import signal
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mailtide.functions.features import N_BUCKETS, FeatureSettings
from mailtide.models import MODEL_TYPES
from mailtide.session import get_session
from mailtide.sources.catalog import english_stop_words, read_stop_words
from mailtide.sources.lines import (
    read_parquet_stream,
    read_socket_stream,
    read_text_stream,
)
from mailtide.sources.model_store import (
    ModelStore,
    ModelTable,
    ModelVersion,
    pin_model_versions,
)
from mailtide.streaming.evaluator import REPORTS, Evaluator, RefreshingEvaluator
from mailtide.streaming.job import StreamJob
from mailtide.streaming.landing import SpamFilter
from mailtide.streaming.trainer import Trainer

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(get_session(args.local), args)
    except (AnalysisException, LookupError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_feature_settings(spark, args)
    job = Trainer(
        spark, args.out, settings, args.kinds, keep_last=args.keep, strict=args.strict
    )
    _run_job(job, args)
    for model_type in args.kinds:
        print(model_type)
        _show(job.metrics(model_type), ["tick"])


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.refresh:
        if args.model not in MODEL_TYPES:
            raise ValueError(f"--refresh follows a kind: {', '.join(MODEL_TYPES)}")
        store = ModelStore(spark, args.store)
        job = RefreshingEvaluator(
            spark, args.out, store, args.model, strict=args.strict
        )
    else:
        job = Evaluator(
            spark, args.out, [_pin_model_version(spark, args)], strict=args.strict
        )
    reports = job.summaries[REPORTS]
    order = ["tick", "model", "row_kind", "label"]

    def show_latest_report(epoch: int) -> None:
        if reports.has(epoch):
            _show(_filter_latest_tick(reports.read_epochs(epoch)), order)

    _run_job(job, args, show_latest_report)
    _show(job.summary(REPORTS), order)


def _filter(spark: SparkSession, args: argparse.Namespace) -> None:
    job = SpamFilter(
        spark, args.out, _pin_model_version(spark, args), strict=args.strict
    )
    _run_job(job, args)
    print(f"spam: {job.spam.read().count()}, ham: {job.ham.read().count()}")


def _pin_model_version(spark: SparkSession, args: argparse.Namespace) -> ModelVersion:
    table = ModelTable(spark, args.store, _build_feature_settings(spark, args))
    (version,) = (
        table.current(args.model)
        if args.model in MODEL_TYPES
        else table.load(args.model)
    )
    return pin_model_versions(spark, args.out, version)[0]


def _build_feature_settings(
    spark: SparkSession, args: argparse.Namespace
) -> FeatureSettings:
    stop_words = (
        read_stop_words(spark, args.stop_words)
        if args.stop_words
        else english_stop_words()
    )
    return FeatureSettings(stop_words, args.buckets)


def _run_job(
    job: StreamJob,
    args: argparse.Namespace,
    after_epoch: Callable[[int], None] | None = None,
) -> None:
    lines_df = _lines(job.spark, args)
    if not (args.follow or args.socket):
        job.drain(lines_df)
        return
    # PySpark's default signal handler would call into the JVM during awaitTermination and fail.
    received_signals: list[int] = []
    for sig in (signal.SIGINT, signal.SIGTERM):
        signal.signal(sig, lambda signum, _: received_signals.append(signum))
    query = job.start(lines_df, after_epoch)
    while not query.awaitTermination(timeout=1):
        if received_signals:
            query.stop()
    job.finish()


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.socket:
        host, _, port = args.socket.rpartition(":")
        return read_socket_stream(spark, host, int(port))
    options = {"maxFilesPerTrigger": args.max_files} if args.max_files else {}
    if args.text:
        return read_text_stream(spark, args.text, **options)
    return read_parquet_stream(spark, args.recorded, **options)


def _filter_latest_tick(df: DataFrame) -> DataFrame:
    return df.filter(df["tick"] == df.selectExpr("max(tick)").scalar())


def _show(df: DataFrame, order: list[str]) -> None:
    """Print the last rows sorted by ``order``. The full results are in the job's output tables."""
    tail_df = df.orderBy(order, ascending=False).limit(_MAX_DISPLAY_ROWS)
    tail_df.orderBy(order).show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    stream_parser = argparse.ArgumentParser(add_help=False)
    source_group = stream_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--recorded", metavar="PATH", help="Parquet lines with times of arrival"
    )
    source_group.add_argument(
        "--text", metavar="FOLDER", help="text files, timed by their last change"
    )
    source_group.add_argument(
        "--socket", metavar="HOST:PORT", help="a TCP feed; implies --follow"
    )
    stream_parser.add_argument(
        "--out", required=True, help="the job's folder; use it again to resume"
    )
    stream_parser.add_argument(
        "--follow", action="store_true", help="run every second until stopped"
    )
    stream_parser.add_argument(
        "--max-files", type=int, metavar="N", help="files per micro-batch"
    )
    stream_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad line or record"
    )
    stream_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    feature_group = stream_parser.add_argument_group(
        "features", "ignored for a model saved with its own"
    )
    feature_group.add_argument(
        "--stop-words", metavar="PATH", help="default: Spark's English list"
    )
    feature_group.add_argument("--buckets", type=int, default=N_BUCKETS)

    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument(
        "model", help="a name such as svm_v3, or a kind for its latest version"
    )
    model_parser.add_argument(
        "--store", required=True, help="a folder or table of saved models"
    )

    parser = argparse.ArgumentParser(prog="mailtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    train_parser = subparsers.add_parser(
        "train", parents=[stream_parser], help="learn and save models per tick"
    )
    train_parser.add_argument("kinds", nargs="+", choices=list(MODEL_TYPES))
    train_parser.add_argument(
        "--keep", type=int, metavar="N", help="keep only this run's last N versions"
    )
    train_parser.set_defaults(run=_train)

    evaluate_parser = subparsers.add_parser(
        "evaluate", parents=[model_parser, stream_parser], help="report per tick"
    )
    evaluate_parser.add_argument(
        "--refresh", action="store_true", help="follow a kind's newest version"
    )
    evaluate_parser.set_defaults(run=_evaluate)

    filter_parser = subparsers.add_parser(
        "filter", parents=[model_parser, stream_parser], help="file as spam or ham"
    )
    filter_parser.set_defaults(run=_filter)
    return parser
