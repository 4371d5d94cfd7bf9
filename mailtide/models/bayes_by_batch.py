"""Evaluations that require one naive Bayes model per archive batch.

Model statistics are additive, so a single aggregation by batch is enough: cumulative models are
running totals, and leave-one-out models subtract a batch from the total. The number of batches is
unbounded, so the sums stay in a table and models are built and broadcast in pages of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailtide.models.naive_bayes import ROW_BUCKET, NaiveBayes, class_sums
from mailtide.models.scoring import score_all, score_by_model_key
from mailtide.operators import metrics
from mailtide.operators.frames import aggregate, create_small_dataframe
from mailtide.operators.mails import select_model_input
from mailtide.sources.scratch import ScratchDir

_BUCKETS_PER_PAGE = 1 << 20


def evaluate_after_each_batch(
    train_df: DataFrame, test_df: DataFrame, width: int
) -> DataFrame:
    """Evaluate the cumulative model after each ``batch_no`` on the full test set."""
    model, rows = NaiveBayes.untrained(width), []
    with ScratchDir(train_df.sparkSession) as scratch:
        for page in _iter_batch_model_pages(
            scratch.store(class_sums(train_df, "batch_no")), width
        ):
            snapshots = {}
            for batch_no, batch_model in page.items():
                model = snapshots[str(batch_no)] = model.add(
                    batch_model.class_rows, batch_model.feature_sums
                )
            count_exprs = (
                f"count_if({condition})"
                for condition in metrics.CONFUSION_CONDITIONS.values()
            )
            count_rows = aggregate(
                score_all(test_df, snapshots), ["model"], *count_exprs
            ).collect()
            confusion_counts = {name: counts for name, *counts in count_rows}
            for name, snapshot in snapshots.items():
                rows.append(
                    (
                        int(name),
                        snapshot.rows_seen,
                        *confusion_counts.get(name, [0, 0, 0, 0]),
                    )
                )
    schema = (
        "batch_no int, rows_seen bigint, tp bigint, fp bigint, fn bigint, tn bigint"
    )
    return create_small_dataframe(train_df.sparkSession, rows, schema).selectExpr(
        "*", metrics.OUTCOME_ACCURACY
    )


def leave_one_batch_out(examples_df: DataFrame, width: int) -> DataFrame:
    """Cross-validate by ``batch_no``, computing each batch's accuracy after training on the rest."""
    rows = []
    with ScratchDir(examples_df.sparkSession) as scratch:
        examples_df = scratch.store(
            select_model_input(examples_df, "batch_no", "label")
        )
        sums_df = scratch.store(class_sums(examples_df, "batch_no"))
        totals_df = aggregate(sums_df, ["class_index", "bucket"], "sum(total) as total")
        full_model = NaiveBayes.untrained(width).add_sums(totals_df.toArrow())
        for page in _iter_batch_model_pages(sums_df, width):
            fold_models = {
                fold: full_model.add(-model.class_rows, -model.feature_sums)
                for fold, model in page.items()
            }
            folds_df = examples_df.filter(
                f"batch_no >= {min(page)} and batch_no <= {max(page)}"
            )
            scored_df = score_by_model_key(folds_df, fold_models, "batch_no")
            n_correct = dict(
                aggregate(scored_df, ["batch_no"], metrics.N_CORRECT).collect()
            )
            for batch_no, batch_model in page.items():
                n_train = fold_models[batch_no].rows_seen
                rows.append(
                    (
                        batch_no,
                        n_train,
                        batch_model.rows_seen,
                        n_correct[batch_no] if n_train else None,
                    )
                )
    schema = "batch_no int, n_train bigint, n_test bigint, n_correct bigint"
    folds_df = create_small_dataframe(examples_df.sparkSession, rows, schema)
    return folds_df.selectExpr("*", "n_correct / n_test as accuracy")


def _iter_batch_model_pages(
    sums_df: DataFrame, width: int
) -> Iterator[dict[int, NaiveBayes]]:
    """Yield pages of single-batch models in ascending ``batch_no`` order."""
    batches_df = sums_df.filter(f"bucket = {ROW_BUCKET}").select("batch_no").distinct()
    batch_numbers = sorted(row.batch_no for row in batches_df.collect())
    page_size = max(1, _BUCKETS_PER_PAGE // width)
    empty_model = NaiveBayes.untrained(width)
    for start in range(0, len(batch_numbers), page_size):
        page = batch_numbers[start : start + page_size]
        page_sums = sums_df.filter(
            f"batch_no >= {page[0]} and batch_no <= {page[-1]}"
        ).toArrow()
        yield {
            batch_no: empty_model.add_sums(
                page_sums.filter(pc.field("batch_no") == batch_no)
            )
            for batch_no in page
        }
