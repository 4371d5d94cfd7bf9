"""Hyperparameter sweeps evaluated on the test set. All variants in a sweep share the same scans."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, inline, lit

from mailtide.functions.features import hashed_features
from mailtide.functions.text import StopWords
from mailtide.models import NaiveBayes
from mailtide.models.naive_bayes import class_sums
from mailtide.models.scoring import score_variants, verdicts
from mailtide.models.svm_solver import fit_converged
from mailtide.operators import metrics
from mailtide.operators.frames import cached, create_small_dataframe, spread
from mailtide.operators.mails import select_model_input, with_features
from mailtide.sources.catalog import Catalog

SMOOTHING_EXPONENTS = (-3, -2, -1, 0, 1)
FIT_PRIOR_OPTIONS = {"learned": True, "uniform": False}
HASH_WIDTHS = (256, 1024, 4096, 16384, 65536)
PENALTY_EXPONENTS = (-5, -4, -3)
PENALTY_TOLERANCE = 0.04


def nb_smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes accuracy for five smoothing values, with learned and uniform priors."""
    catalog = Catalog(spark, data_dir)
    model = catalog.untrained("nb").partial_fit(catalog.example_features("train_mails"))
    variants = {
        (exponent, prior): replace(
            model, smoothing=10.0**exponent, learn_prior=fit_prior
        )
        for exponent in SMOOTHING_EXPONENTS
        for prior, fit_prior in FIT_PRIOR_OPTIONS.items()
    }
    test_df = catalog.example_features("test_mails").filter(lit(model.rows_seen > 0))
    scored_df = score_variants(test_df, variants, "alpha_exp int, prior string")
    return _test_totals(scored_df, "alpha_exp", "prior")


def hash_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes accuracy for five hash bucket counts.

    Text is hashed once at the largest width; smaller widths are derived by merging buckets.
    """
    catalog = Catalog(spark, data_dir)
    settings = replace(catalog.settings, n_buckets=max(HASH_WIDTHS))
    train_df = with_features(catalog.examples("train_mails"), settings)
    base_model = NaiveBayes.untrained(settings.n_buckets).partial_fit(train_df)
    variants = {}
    for width in HASH_WIDTHS:
        model = base_model.as_if_hashed_to(width)
        variants[width, int(model.feature_sums[:, :width].any(axis=0).sum())] = model
    test_df = with_features(catalog.examples("test_mails"), settings).filter(
        lit(base_model.rows_seen > 0)
    )
    scored_df = score_variants(test_df, variants, "n_buckets int, used_buckets int")
    return _test_totals(scored_df, "n_buckets", "used_buckets").drop("n_flagged")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how the subject, stop word removal and normalisation affect naive Bayes accuracy."""
    catalog = Catalog(spark, data_dir)
    settings = catalog.settings
    message = col("message")
    variants = {
        "standard": hashed_features(message, settings),
        "with_subject": hashed_features(concat_ws(" ", "subject", message), settings),
        "subject_only": hashed_features(col("subject"), settings),
        "no_stop_words": hashed_features(
            message, replace(settings, stop_words=StopWords())
        ),
        "raw_counts": hashed_features(message, replace(settings, normalise=False)),
    }
    train_df = spread(catalog.examples("train_mails")).withColumns(variants)
    unpivoted_df = train_df.unpivot("label", list(variants), "variant", "features")
    sums = class_sums(unpivoted_df, "variant").toArrow()

    prediction_cols = []
    for name, features in variants.items():
        model = catalog.untrained("nb").add_sums(
            sums.filter(pc.field("variant") == name)
        )
        prediction_cols.append(verdicts({name: model}, features))
    test_df = spread(catalog.examples("test_mails")).filter(lit(sums.num_rows > 0))
    scored_df = test_df.select("label", inline(concat(*prediction_cols)))
    return _test_totals(scored_df.withColumnRenamed("model", "variant"), "variant")


def svm_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss, squared weight norm and accuracy of near-optimal SVMs for three penalties."""
    catalog = Catalog(spark, data_dir)
    penalties = [10.0**exponent for exponent in PENALTY_EXPONENTS]
    with cached(
        select_model_input(catalog.example_features("train_mails"), "label")
    ) as train_df:
        fits = fit_converged(
            train_df, catalog.settings.n_buckets, penalties, PENALTY_TOLERANCE
        )
    fits_by_exponent = dict(zip(PENALTY_EXPONENTS, fits))

    rows = []
    if fits:
        variants = {
            (exponent,): fit.model for exponent, fit in fits_by_exponent.items()
        }
        scored_df = score_variants(
            catalog.example_features("test_mails"), variants, "exponent int"
        )
        for row in _test_totals(scored_df, "exponent").collect():
            fit = fits_by_exponent[row.exponent]
            losses = fit.mean_hinge, (fit.model.weights**2).sum(), fit.objective
            rows.append(
                (row.exponent, fit.model.rows_seen, row.n_test, *losses, row.accuracy)
            )
    schema = """penalty_exp int, n_train bigint, n_test bigint, mean_hinge double,
                squared_norm double, objective double, accuracy double"""
    return create_small_dataframe(spark, rows, schema)


def _test_totals(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    totals_df = metrics.accuracy_totals(
        metrics.confusion_counts(scored_df, group_cols), group_cols
    )
    return totals_df.withColumnRenamed("n_rows", "n_test")
