"""Test jobs with no SQL equivalent against brute-force results or error bounds on edge cases."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from mailtide.functions.draws import draw
from mailtide.functions.vectors import VectorBatch
from mailtide.models import Network
from mailtide.plans import sql
from mailtide.plans.ingest import holdout_split
from mailtide.plans.stream_training import train
from mailtide.sources.catalog import Catalog
from tests import brute_force
from tests.helpers import JOBS, run_jobs, run_sql, make_sorted_result_getter


@pytest.fixture(scope="module")
def result(spark, odd_dir):
    return make_sorted_result_getter(
        run_jobs(spark, odd_dir, JOBS.keys() - set(sql.list_job_names()))
    )


@pytest.fixture(scope="module")
def records(odd_dir):
    query = sql.with_shared_ctes("select * from records where side = 'train'")
    return run_sql(query, odd_dir).to_pandas()


@pytest.fixture(scope="module")
def examples(odd_dir):
    return brute_force.load_mails(odd_dir, examples_only=True)


def compute_reference_features(mails, data_dir):
    return brute_force.features(list(mails.message), brute_force.stop_words(data_dir))


def test_kmeans_seeds_come_from_first_batch(result, odd_dir):
    seeds = result("kmeans_seed_centres", "cluster")
    mails = brute_force.load_mails(odd_dir)
    first_batch = mails[mails.batch_no == mails.batch_no.min()].set_index("mail_id")
    features = compute_reference_features(first_batch, odd_dir)
    centres = compute_reference_features(first_batch.loc[seeds.mail_id], odd_dir)
    assert list(seeds.n_candidates) == [len(first_batch)] * 2
    assert list(seeds.potential) == approx(
        [brute_force.assign(features, centres[:count])[1].sum() for count in (1, 2)]
    )
    assert seeds.potential[1] < seeds.potential[0]


def test_kmeans_centres_match_running_means(result, odd_dir):
    centres, counts = brute_force.load_saved_centres(odd_dir)
    for _, batch in brute_force.load_mails(odd_dir).groupby("batch_no"):
        centres, counts = brute_force.kmeans_step(
            compute_reference_features(batch, odd_dir), centres, counts
        )
    actual = result("kmeans_partial_fit", "cluster", "bucket")
    assert actual.coordinate.to_numpy() == approx(centres.ravel())
    assert list(actual.groupby("cluster").total_count.max()) == list(counts)


def test_streaming_centre_drift_matches_brute_force(result, records, odd_dir):
    (centres, counts), expected = brute_force.load_saved_centres(odd_dir), []
    for tick, batch in records.groupby("tick"):
        features = compute_reference_features(batch, odd_dir)
        clusters, distances = brute_force.assign(features, centres)
        new_centres, counts = brute_force.kmeans_step(features, centres, counts)
        for n, shift in enumerate(np.linalg.norm(new_centres - centres, axis=1)):
            in_cluster = clusters == n
            expected.append(
                (
                    tick,
                    n,
                    in_cluster.sum(),
                    distances[in_cluster].sum(),
                    counts[n],
                    shift,
                )
            )
        centres = new_centres
    drift = result("kmeans_resume_stream", "tick", "cluster")
    assert drift.to_numpy() == approx(np.array(expected), rel=1e-10)


def test_kmeans_stops_when_assignments_converge(result, odd_dir):
    features = compute_reference_features(brute_force.load_mails(odd_dir), odd_dir)
    centres = brute_force.load_saved_centres(odd_dir)[0]
    prev_clusters = -1
    expected = []
    for iteration in range(1, 21):
        clusters, distances = brute_force.assign(features, centres)
        is_reassigned = clusters != prev_clusters
        for n in (0, 1):
            in_cluster = clusters == n
            expected.append(
                (
                    iteration,
                    n,
                    in_cluster.sum(),
                    is_reassigned[in_cluster].sum(),
                    distances[in_cluster].sum(),
                )
            )
        if not is_reassigned.any():
            break
        centres = brute_force.kmeans_step(features, centres, np.zeros(2))[0]
        prev_clusters = clusters
    assert result("kmeans_converge", "round_no", "cluster").to_numpy() == approx(
        np.array(expected)
    )


def test_dense_vectors_are_close_to_assigned_centre(result, odd_dir):
    actual = result("kmeans_dense_vectors", "vec_id")
    vectors = (
        pd.read_parquet(odd_dir / "embeddings.parquet")
        .set_index("vec_id")
        .embedding.dropna()
    )
    valid_vectors = vectors[
        [len(v) == 64 and np.isfinite(v).all() for v in vectors]
    ].sort_index()
    assert list(actual.vec_id) == list(valid_vectors.index)
    features = np.stack(valid_vectors).astype(float)
    centres = pd.DataFrame(features).groupby(actual.cluster).mean()
    squared_distances = ((features - centres.loc[actual.cluster].to_numpy()) ** 2).sum(
        axis=1
    )
    assert actual.squared_distance.to_numpy() == approx(squared_distances)
    assert (
        squared_distances <= brute_force.assign(features, centres.to_numpy())[1] + 1e-12
    ).mean() >= 0.9
    assert (
        squared_distances.sum()
        <= 0.98 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_vocabulary_estimates_are_within_tolerance(result, odd_dir):
    stop_words = brute_force.stop_words(odd_dir)
    vocabulary = set()
    estimates = result("approx_vocabulary_growth", "batch_no").itertuples()
    batches = brute_force.load_mails(odd_dir).groupby("batch_no")
    for estimate, (_, batch) in zip(estimates, batches, strict=True):
        terms = brute_force.terms(" ".join(batch.message), stop_words)
        vocabulary |= set(terms)
        assert estimate.occurrences == len(terms)
        assert estimate.batch_terms == approx(len(set(terms)), rel=0.05)
        assert estimate.total_terms == approx(len(vocabulary), rel=0.05)


def test_frequent_terms_are_within_error_bounds(result, records, odd_dir):
    actual = result("approx_frequent_terms_stream", "term")
    for label in "01":
        text = " ".join(records.message[records.label == label])
        exact_counts = pd.Series(
            Counter(brute_force.terms(text, brute_force.stop_words(odd_dir)))
        )
        estimates = actual[actual.label == label].set_index("term")
        assert set(estimates.class_total) == {exact_counts.sum()}
        assert set(
            exact_counts.index[exact_counts >= 0.001 * exact_counts.sum()]
        ) <= set(estimates.index)
        assert exact_counts[estimates.index].min() >= 0.0005 * exact_counts.sum()
        assert (
            estimates.occurrences - exact_counts[estimates.index]
        ).abs().max() <= 0.0005 * exact_counts.sum()


def test_score_quantiles_are_within_rank_tolerance(result, odd_dir):
    query = sql.with_shared_ctes(
        "with corpus as (from mails where side = 'train' and is_example),\n"
        "chosen as (from versions where is_current)\n"
        "select kind, label, score from corpus join verdicts using (text_id)"
    )
    scores = run_sql(query, odd_dir).to_pandas().groupby(["kind", "label"]).score
    quantiles = result("approx_score_quantiles", "kind", "label", "pct")
    assert len(quantiles) == 3 * 2 * 7
    for row in quantiles.itertuples():
        group = scores.get_group((row.kind, row.label))
        assert row.n_examples == len(group)
        assert 100 * (group < row.score - 1e-9).mean() <= row.pct + 0.2
        assert 100 * (group <= row.score + 1e-9).mean() >= row.pct - 0.2


@pytest.mark.parametrize("kind", ["nb", "svm", "mlp", "kmeans"])
def test_stream_training_accounts_for_every_record(kind, result, records):
    valid_records = (
        records if kind == "kmeans" else records[records.label.isin(["0", "1"])]
    )
    sizes = valid_records.groupby("tick").size()
    history = result(f"train_{kind}_stream", "tick")
    assert list(history.tick) == list(sizes.index)
    assert list(history.n_holdout) == list(-(-sizes // 5))
    assert list(history.n_train + history.n_holdout) == list(sizes)
    assert list(history.rows_seen) == list(history.n_train.cumsum())
    assert list(history.iloc[:, -1].isna()) == list(history.rows_seen == 0)
    if kind == "kmeans":
        assert list(history.size_0 + history.size_1) == list(history.rows_seen)


@pytest.mark.parametrize("kind", ["svm", "mlp", "kmeans"])
def test_restarted_training_matches_uninterrupted_run(kind, result):
    history = result("train_stream_restart", "tick")
    baseline = result(f"train_{kind}_stream", "tick")
    restarted = history[history.kind == kind]
    assert list(restarted.tick) == list(baseline.tick)
    assert list(restarted.rows_seen) == list(baseline.rows_seen)
    assert list(restarted.score) == approx(
        list(baseline.iloc[:, -1]), rel=1e-12, nan_ok=True
    )
    assert (restarted.weight_norm[restarted.rows_seen > 0] > 0).all()


def test_streaming_inertia_is_computed_on_holdout(spark, odd_dir):
    trainer = train(Catalog(spark, odd_dir), ["kmeans"])
    feature_table = trainer.features.read().orderBy("draw").toArrow()
    features = VectorBatch.from_arrow(feature_table["features"].combine_chunks()).dense(
        4096
    )
    centres = dict(trainer.store.table().rows.select("version_no", "weights").collect())
    for row in trainer.metrics("kmeans").dropna().collect():
        holdout_features = features[feature_table["tick"].to_numpy() == row.tick][
            : row.n_holdout
        ]
        distances = brute_force.assign(
            holdout_features, np.array(centres[row.version_no])
        )[1]
        assert row.neg_inertia == approx(-distances.sum())


def test_replayed_inertia_matches_brute_force_for_some_seed_pair(
    spark, result, odd_dir
):
    mails = brute_force.load_mails(odd_dir)
    sort_keys_df = spark.createDataFrame(mails[["mail_id"]]).withColumn(
        "draw", draw("mail_id")
    )
    batches = (
        mails.merge(sort_keys_df.toPandas()).sort_values("draw").groupby("batch_no")
    )
    splits = [
        np.split(compute_reference_features(batch, odd_dir), [-(-len(batch) // 5)])
        for _, batch in batches
    ]

    def matches_reported_inertia(seeds):
        centres, counts = np.array(seeds), np.zeros(2)
        for (holdout_features, train_features), reported in zip(
            splits, result("kmeans_score", "batch_no").neg_inertia
        ):
            centres, counts = brute_force.kmeans_step(train_features, centres, counts)
            if reported != approx(
                -brute_force.assign(holdout_features, centres)[1].sum()
            ):
                return False
        return True

    assert any(map(matches_reported_inertia, combinations(splits[0][1], 2)))


@pytest.mark.parametrize("kind", ["nb", "svm", "mlp", "kmeans"])
def test_training_with_late_data_matches_uninterrupted_run(kind, result, odd_dir):
    """In the test dataset, the delivered lines are exactly the training lines."""
    history = result("late_tick_stream", "delivery_no", "tick").query("kind == @kind")
    last_delivery = history[history.delivery_no == history.delivery_no.max()]
    baseline = result(f"train_{kind}_stream", "tick")
    count_cols = ["tick", "n_train", "n_holdout", "rows_seen"]
    assert (
        last_delivery[count_cols].to_numpy().tolist()
        == baseline[count_cols].to_numpy().tolist()
    )
    assert list(last_delivery.score) == approx(
        list(baseline.iloc[:, -1]), rel=1e-9, nan_ok=True
    )
    assert list(history.groupby("tick").n_new.sum()) == list(
        last_delivery.n_train + last_delivery.n_holdout
    )
    deliveries = pd.read_parquet(odd_dir / "delivered_lines.parquet").delivery_no
    assert set(history.delivery_no) == set(deliveries) and history.n_new.min() == 0


def test_corrected_model_reflects_latest_record_versions(result, records, odd_dir):
    features, current, expected = compute_reference_features(records, odd_dir), {}, []
    for tick, batch in records.sort_values("delivery_no").groupby("tick"):
        previous = dict(current)
        current |= zip(zip(batch.line_id, batch.record_key), batch.index)
        for label in "01":
            old_keys, new_keys = (
                {
                    key
                    for key, row_index in snapshot.items()
                    if records.label[row_index] == label
                }
                for snapshot in (previous, current)
            )
            norm = np.linalg.norm(
                features[[current[key] for key in new_keys]].sum(axis=0)
            )
            expected.append(
                [
                    tick,
                    label,
                    len(new_keys),
                    approx(norm),
                    len(new_keys - old_keys),
                    len(old_keys - new_keys),
                ]
            )
    assert (
        result("nb_corrections_stream", "tick", "label").to_numpy().tolist() == expected
    )


def test_streaming_naive_bayes_learns_new_classes(result, records, odd_dir):
    test_mails = brute_force.load_mails(odd_dir, "test_mails")
    expected = []
    features = compute_reference_features(records, odd_dir)
    test_features = compute_reference_features(test_mails, odd_dir)
    for tick in sorted(set(records.tick)):
        train_rows = records[records.tick <= tick]
        predictions = brute_force.naive_bayes_predict(
            features[train_rows.index], train_rows.label, test_features
        )
        for index, (label, class_rows) in enumerate(train_rows.groupby("label")):
            norm = np.linalg.norm(features[class_rows.index].sum(axis=0))
            predicted_rows = test_mails[predictions == label]
            test_counts = len(predicted_rows), (predicted_rows.label == label).sum()
            expected.append(
                [tick, label, index, len(class_rows), approx(norm), *test_counts]
            )
    assert (
        result("nb_open_classes_stream", "tick", "label").to_numpy().tolist()
        == expected
    )


def test_every_holdout_document_is_scored_for_every_class(result, odd_dir):
    documents = pd.read_parquet(odd_dir / "documents.parquet").dropna(
        subset=["text", "lang"]
    )
    is_holdout = documents.doc_id % 5 == 0
    scores = result("multiclass_partial_fit", "class_label")
    assert len(scores) == 2 * is_holdout.sum() * documents.lang[~is_holdout].nunique()
    scores_by_document = scores.groupby(["kind", "doc_id"]).score
    assert sorted(scores_by_document.idxmax()) == list(
        scores.index[scores.is_predicted]
    )
    assert scores_by_document.sum()["mlp"].to_numpy() == approx(1)


def test_archive_replays_hold_out_a_fifth_of_every_batch(result, odd_dir):
    histories = dict(iter(result("holdout_accuracy", "batch_no").groupby("kind")))
    histories["kmeans"] = result("kmeans_score", "batch_no")
    assert len(histories) == 4
    for kind, history in histories.items():
        mails = brute_force.load_mails(odd_dir, examples_only=kind != "kmeans")
        sizes = mails.groupby("batch_no").size()
        assert list(history.n_holdout) == list(-(-sizes // 5))
        assert list(history.rows_seen) == list((4 * sizes // 5).cumsum())


def test_replayed_naive_bayes_does_not_train_on_holdout(spark, result, odd_dir):
    split = (
        holdout_split(spark, str(odd_dir)).select("mail_id", "is_holdout").toPandas()
    )
    mails = brute_force.load_mails(odd_dir).merge(split)
    features = compute_reference_features(mails, odd_dir)
    expected = []
    for batch_no, holdout_rows in mails[mails.is_holdout].groupby("batch_no"):
        train_rows = mails[~mails.is_holdout & (mails.batch_no <= batch_no)]
        predictions = brute_force.naive_bayes_predict(
            features[train_rows.index], train_rows.label, features[holdout_rows.index]
        )
        expected.append((predictions == holdout_rows.label).mean())
    assert (
        list(result("holdout_accuracy", "batch_no").query("kind == 'nb'").accuracy)
        == expected
    )


def test_holdout_size_rounds_up_for_small_batches(result, examples):
    split = result("holdout_split", "mail_id")
    assert list(split.mail_id) == sorted(examples.mail_id)
    sizes = examples.groupby("batch_no").size()
    assert sizes.min() == 1
    assert list(split.groupby("batch_no").is_holdout.sum()) == list(-(-sizes // 5))


def test_kmeans_sweep_assigns_all_examples_for_every_k(result, examples, odd_dir):
    features = compute_reference_features(examples, odd_dir)
    totals = result("kmeans_k_sweep", "k").groupby("k").sum()
    assert set(totals.n_mails) == {len(examples)}
    assert set(totals.n_spam) == {(examples.label == "1").sum()}
    assert totals.inertia[1] == approx(((features - features.mean(axis=0)) ** 2).sum())
    assert totals.inertia.max() == totals.inertia[1]


def test_converged_svm_reports_correct_objective(result, examples, odd_dir):
    features = compute_reference_features(examples, odd_dir)
    signed_labels = np.where(examples.label == "1", 1, -1)
    model = result("svm_fit_converged", "bucket")
    intercept = model.weight[0]
    weights = model.weight[1:].to_numpy()
    hinge_loss = np.maximum(
        0, 1 - signed_labels * (features @ weights + intercept)
    ).mean()
    assert model.objective[0] == approx(hinge_loss + 0.00005 * weights @ weights)
    assert not weights[~features.any(axis=0)].any()

    sweep = result("svm_penalty_sweep", "penalty_exp")
    l2_penalties = 10.0**sweep.penalty_exp * sweep.squared_norm / 2
    assert list(sweep.objective) == approx(list(sweep.mean_hinge + l2_penalties))
    assert sweep.objective[1] == approx(model.objective[0], abs=0.05)


@pytest.fixture(scope="module")
def in_training_order(spark, examples):
    sort_keys_df = spark.createDataFrame(examples[["mail_id"]]).withColumn(
        "draw", draw("mail_id")
    )
    return examples.merge(sort_keys_df.toPandas()).sort_values(
        ["batch_no", "draw"], ignore_index=True
    )


@pytest.fixture(scope="module")
def unseen_points(odd_dir):
    test_mails = brute_force.load_mails(odd_dir, "test_mails", examples_only=True)
    return compute_reference_features(test_mails.sort_values("mail_id"), odd_dir)


def test_svm_training_matches_sequential_sgd(
    result, in_training_order, unseen_points, odd_dir
):
    signed_labels = np.where(in_training_order.label == "1", 1, -1)
    weights, intercept = brute_force.svm_descent(
        compute_reference_features(in_training_order, odd_dir), signed_labels
    )
    margins = result("svm_partial_fit", "mail_id").margin.to_numpy()
    assert margins == approx(unseen_points @ weights + intercept)


def test_mlp_training_matches_reference_adam(
    result, in_training_order, unseen_points, odd_dir
):
    mini_batches = [
        (
            compute_reference_features(batch[start : start + 200], odd_dir),
            batch.label[start : start + 200] == "1",
        )
        for _, batch in in_training_order.groupby("batch_no")
        for start in range(0, len(batch), 200)
    ]
    layers = brute_force.adam_descent(Network.untrained(4096).layers, mini_batches)
    actual = result("mlp_partial_fit", "mail_id").probability.to_numpy()
    assert actual == approx(brute_force.forward(layers, unseen_points)[1], abs=1e-4)


def test_experiments_account_for_every_example(result, examples):
    def compute_batch_sizes(n_batches):
        return np.bincount(np.arange(len(examples)) * n_batches // len(examples))

    comparison = result("model_comparison", "kind", "n_batches")
    assert len(comparison) == 12
    for row in comparison.itertuples():
        assert row.rows_seen == (4 * compute_batch_sizes(row.n_batches) // 5).sum()
        n_correct = row.ham_recall * row.n_ham + row.spam_recall * row.n_spam
        assert row.accuracy == approx(n_correct / (row.n_ham + row.n_spam))
    curves = result("learning_curves", "kind", "batch_index")
    assert (
        list(curves.rows_seen) == list((4 * compute_batch_sizes(15) // 5).cumsum()) * 3
    )
    epochs = result("multi_pass_training", "kind", "pass_no")
    assert list(epochs.rows_seen) == [n * len(examples) for n in range(1, 6)] * 2
    rows_per_batch = (
        result("resume_saved_classifiers", "kind", "batch_no")
        .groupby("kind")
        .rows_seen.diff()
    )
    assert (
        list(rows_per_batch.dropna())
        == list(examples.groupby("batch_no").size())[1:] * 2
    )


def test_joint_and_separate_training_have_equal_row_counts(result):
    joint_rows_seen = (
        result("train_then_evaluate", "kind").groupby("kind").rows_seen.max()
    )
    assert len(joint_rows_seen) == 4
    for kind, rows_seen in joint_rows_seen.items():
        assert rows_seen == result(f"train_{kind}_stream", "tick").rows_seen.max()
