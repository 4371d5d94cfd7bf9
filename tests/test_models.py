from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from mailtide.concurrency import map_concurrently
from mailtide.models import KMeans, LinearSvm, NaiveBayes, Network, base, lloyd, network
from mailtide.models.bayes_curve import learning_curve
from mailtide.models.kmeans import seed_centres
from mailtide.models.multiclass import OneVsRestSvm, SoftmaxNetwork
from mailtide.models.multiclass_bayes import explode_salted_entries
from mailtide.models.scoring import measure, score
from mailtide.models.sharding import shard_count, task_count
from mailtide.models.svm_solver import fit_converged
from tests import brute_force
from tests.helpers import make_training_df, to_vectors, make_two_class_data


def accuracy(model, features, labels):
    return np.mean(model.scorer()(to_vectors(features))[0] == labels)


def scores(model, features):
    return model.scorer()(to_vectors(np.asarray(features, float)))[1]


def build_naive_bayes(features, labels):
    feature_sums = np.array([features[labels == c].sum(axis=0) for c in (0, 1)])
    return NaiveBayes(len(features), np.bincount(labels, minlength=2), feature_sums)


class TestNaiveBayes:
    def test_worked_example_in_two_batches(self, spark):
        model = NaiveBayes.untrained(3).partial_fit(
            make_training_df(spark, [[1, 0, 0], [0, 0, 0]], 0)
        )
        model = model.partial_fit(make_training_df(spark, [[0.25, 0.75, 0]], 1))
        assert model.rows_seen == 3 and model.class_rows.tolist() == [2, 1]
        assert np.exp(model.log_probabilities()).ravel() * 4 == approx(
            [2, 1, 1, 1.25, 1.75, 1]
        )
        assert np.exp(scores(model, [[0, 1, 0], [0, 0, 0]])) == approx(
            [1.75 / 2, 1 / 2]
        )
        assert np.exp(scores(replace(model, learn_prior=False), [[0, 1, 0]])) == approx(
            [1.75]
        )

    @pytest.mark.parametrize(
        ("class_rows", "prediction"), [([0, 1], "1"), ([1, 1], "0")]
    )
    def test_never_predicts_unseen_class_and_breaks_ties_as_ham(
        self, spark, class_rows, prediction
    ):
        model = NaiveBayes(1, np.array(class_rows), np.zeros((2, 1)))
        assert (
            score(make_training_df(spark, [[1]]), model).first().prediction
            == prediction
        )

    def test_rejects_unknown_labels(self, spark):
        with pytest.raises(Exception, match="unknown label junk"):
            NaiveBayes.untrained(1).partial_fit(make_training_df(spark, [[1]], "junk"))

    def test_learning_curve_trains_cumulatively_across_segments(self, spark):
        features, labels = make_two_class_data(431, width=12)
        features[100:300, :6] = 0
        indexed_df = make_training_df(spark, features, labels).withColumnRenamed(
            "draw", "position"
        )
        positions, expected = np.arange(len(features)), []
        for size in (10, 25):
            for segment in range(positions[-1] // size + 1):
                is_train = (positions % 5 != 0) & (positions // size <= segment)
                is_holdout = (positions % 5 == 0) & (positions // size == segment)
                model = build_naive_bayes(features[is_train], labels[is_train])
                holdout_accuracy = accuracy(
                    model, features[is_holdout], labels[is_holdout]
                )
                expected.append(
                    (size, segment, is_train.sum(), is_holdout.sum(), holdout_accuracy)
                )
        assert (
            sorted(learning_curve(indexed_df, len(features), 12, [10, 25]).collect())
            == expected
        )


class TestLinearSvm:
    def test_worked_example(self, spark):
        model = LinearSvm.untrained(2).partial_fit(
            make_training_df(spark, [[0.25, 0]], 1), 1
        )
        assert (*model.weights, model.intercept) == approx((2.5, 0, 10))
        model = model.partial_fit(make_training_df(spark, [[0, 0.5]], 0), 1)
        assert (*model.weights, model.intercept) == approx(
            (2.497502, -4.995005, 0.00999), abs=1e-6
        )

    def test_single_shard_matches_sequential_sgd(self, spark):
        features, labels = make_two_class_data(1500, width=8)
        initial_model = replace(LinearSvm.untrained(8), rows_per_shard=1500)
        model = initial_model.partial_fit(
            make_training_df(spark, features, labels), 1500
        )
        weights, intercept = brute_force.svm_descent(features, 2 * labels - 1)
        assert model.weights == approx(weights) and model.intercept == approx(intercept)

    def test_fit_matches_row_weighted_average_of_per_shard_sgd(self, spark):
        features, labels = make_two_class_data(95, width=8)
        initial_model = LinearSvm(500, np.full(8, 0.25), 0.25, rows_per_shard=10)
        model = initial_model.partial_fit(make_training_df(spark, features, labels), 95)
        shards = [np.arange(offset, 95, 10) for offset in range(10)]
        fits = (
            brute_force.svm_descent(features[s], 2 * labels[s] - 1, 0.25, 500)
            for s in shards
        )
        expected = np.average(
            [np.append(*fit) for fit in fits], 0, list(map(len, shards))
        )
        assert np.append(model.weights, model.intercept) == approx(expected)

    def test_one_vs_rest_fits_one_linear_model_per_class(self, spark):
        features = make_two_class_data(1200, width=8)[0]
        labels = np.arange(1200) % 3
        initial_model = OneVsRestSvm.untrained(8, ["0", "1", "2"])
        model = initial_model.partial_fit(
            make_training_df(spark, features, labels), 1200
        )
        binary_svm = LinearSvm.untrained(8).partial_fit(
            make_training_df(spark, features, labels // 2), 1200
        )
        assert model.parameters[:, 2] == approx(
            np.append(binary_svm.weights, binary_svm.intercept)
        )

    def test_converged_fit_bounds_optimum_regardless_of_partitioning(self, spark):
        features, labels = make_two_class_data(300, width=2)
        grid = np.array(np.meshgrid(*[np.linspace(-4, 4, 33)] * 3)).reshape(3, -1)
        margins = (2 * labels - 1)[:, np.newaxis] * (features @ grid[:2] + grid[2])
        grid_min = min(
            np.maximum(0, 1 - margins).mean(axis=0)
            + 0.005 * (grid[:2] ** 2).sum(axis=0)
        )

        df = make_training_df(spark, features, labels)
        (fit,), (refit,) = (
            fit_converged(df.coalesce(n), 2, [0.01], 0.02) for n in (1, 3)
        )
        assert fit.lower_bound <= grid_min and fit.objective <= fit.lower_bound + 0.02
        assert np.array_equal(fit.model.weights, refit.model.weights)

    @pytest.mark.parametrize(
        ("points", "classes", "least"),
        [
            ([[1, 0], [0, 1]], [1, 1], 0),
            ([[1, 0], [1, 0]], [0, 1], 1),
            ([[0, 0]] * 4, [0, 0, 0, 1], 0.5),
        ],
    )
    def test_converged_fit_on_degenerate_examples(self, spark, points, classes, least):
        (fit,) = fit_converged(
            make_training_df(spark, points, classes), 2, [0.0001], 0.02
        )
        assert fit.objective == approx(least, abs=0.02)


class TestNetwork:
    @pytest.fixture
    def tiny(self):
        layers = {
            "weights": np.array([[1, -1], [-1, 1]]),
            "biases": np.zeros(2),
            "out_bias": 0,
        }
        other_fields = {
            "out_weights": [2, -2],
            "rows_seen": 0,
            "optimiser_state": np.zeros(0),
        }
        return Network.from_fields(layers | other_fields)

    def test_forward_pass(self, tiny):
        is_spam, logits = tiny.scorer()(
            to_vectors(np.array([[1.0, 0], [0, 1], [0, 0]]))
        )
        assert logits.tolist() == [2, -2, 0] and is_spam.tolist() == [
            True,
            False,
            False,
        ]

    def test_untrained_network_returns_zero_logit_for_empty_mail(self):
        assert scores(Network.untrained(5), [[0] * 5]) == approx([0])

    def test_first_step_size_equals_learning_rate(self, spark, tiny):
        model = tiny.partial_fit(make_training_df(spark, [[1, 0]], 1), 1)
        assert model.layers.out_weights[0] == approx(2.001, abs=1e-6)
        assert model.layers.out_bias[0] == approx(0.001, abs=1e-6)
        assert (
            model.partial_fit(make_training_df(spark, [[1, 0]] * 401, 1), 401).steps
            == 4
        )

    def test_unused_weights_decay_to_zero_and_not_to_subnormal_floats(
        self, spark, tiny
    ):
        one_row_batches = make_training_df(
            spark, [[1, 0]] * 1700, 1, batches=np.arange(1700)
        )
        model = replace(tiny, parameters=tiny.parameters / 100).partial_fit(
            one_row_batches, 1700
        )
        magnitudes = np.abs(np.concatenate([model.parameters, model.optimiser_state]))
        assert model.steps == 1700 and not magnitudes.all()
        assert magnitudes[magnitudes > 0].min() >= np.finfo(np.float32).tiny

    def test_fit_matches_row_weighted_average_of_per_shard_adam(self, spark):
        features, labels = make_two_class_data(1300, width=8)
        initial_model = replace(Network.untrained(8, units=5), rows_per_shard=450)
        model = initial_model.partial_fit(
            make_training_df(spark, features, labels), 1300
        )
        shards = [np.arange(offset, 1300, 3) for offset in range(3)]
        fits = []
        for shard in shards:
            batches = [
                (features[idx], labels[idx]) for idx in np.split(shard, [200, 400])
            ]
            fits.append(
                np.concatenate(
                    brute_force.adam_descent(initial_model.layers, batches), axis=None
                )
            )
        assert model.parameters == approx(
            np.average(fits, 0, list(map(len, shards))), abs=1e-6
        )

    def test_softmax_gradient_matches_finite_differences(self):
        vectors = to_vectors(make_two_class_data(7, width=5)[0])
        labels = np.arange(7) % 3
        model = SoftmaxNetwork.untrained(5, units=3, classes=["a", "b", "c"])

        def loss(parameters):
            perturbed = replace(model, parameters=parameters)
            sq_norm = (perturbed.layers.weights**2).sum() + (
                perturbed.layers.out_weights**2
            ).sum()
            log_losses = -np.log(
                perturbed.class_scorer()(vectors)[np.arange(7), labels]
            )
            return (log_losses.sum() + network.L2_PENALTY / 2 * sq_norm) / 7

        steps = 1e-6 * np.eye(len(model.parameters))
        expected = [
            (loss(model.parameters + h) - loss(model.parameters - h)) / 2e-6
            for h in steps
        ]
        gradient = replace(model, parameters=np.empty_like(model.parameters))
        network.write_gradient(gradient.layers, model.layers, vectors, labels)
        assert gradient.parameters == approx(np.array(expected), abs=1e-8)

    def test_gradient_matches_finite_differences(self):
        (features, labels), model = make_two_class_data(7, width=5), Network.untrained(
            5, units=3
        )

        def loss(parameters):
            perturbed = replace(model, parameters=parameters)
            sq_norm = (perturbed.layers.weights**2).sum() + (
                perturbed.layers.out_weights**2
            ).sum()
            log_losses = np.logaddexp(0, (1 - 2 * labels) * scores(perturbed, features))
            return (log_losses.sum() + network.L2_PENALTY / 2 * sq_norm) / len(features)

        steps = 1e-6 * np.eye(len(model.parameters))
        expected = [
            (loss(model.parameters + h) - loss(model.parameters - h)) / 2e-6
            for h in steps
        ]
        gradient = replace(model, parameters=np.empty_like(model.parameters))
        network.write_gradient(
            gradient.layers, model.layers, to_vectors(features), labels
        )
        assert gradient.parameters == approx(np.array(expected), abs=1e-8)


@pytest.mark.parametrize("model_type", [LinearSvm, Network])
class TestShardedDescent:
    def test_fit_is_independent_of_partitioning_and_arrow_batch_size(
        self, spark, model_type
    ):
        df = make_training_df(spark, *make_two_class_data(34_000))
        baseline = model_type.untrained(64).partial_fit(df, 34_000)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "333")
        repartitioned = model_type.untrained(64).partial_fit(df.repartition(7), 34_000)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        features, labels = make_two_class_data(2000, seed=1)
        assert accuracy(baseline, features, labels) > 0.95
        assert np.array_equal(
            scores(baseline, features), scores(repartitioned, features)
        )

    def test_combined_small_batches_match_sequential_fits(self, spark, model_type):
        features, labels = make_two_class_data(900)
        df = make_training_df(spark, features, labels, batches=np.arange(900) % 3)
        sequential_model = initial_model = model_type.untrained(64)
        for batch in range(3):
            sequential_model = sequential_model.partial_fit(
                df.filter(f"batch = {batch}"), 300
            )
        assert initial_model.can_join(900)
        assert scores(initial_model.partial_fit(df, 900), features) == approx(
            scores(sequential_model, features)
        )


class TestKMeans:
    def test_worked_example(self, spark):
        initial_model = KMeans(
            6, np.array([[0.0, 0], [10, 10], [99, 99]]), np.array([2, 2, 2])
        )
        model = initial_model.partial_fit(
            make_training_df(spark, [[1, 1], [2, 2], [7, 7]]), 3
        )
        assert model.centres.tolist() == [[0.75, 0.75], [9, 9], [99, 99]]
        assert model.counts.tolist() == [4, 3, 2]
        assert (
            measure(make_training_df(spark, [[1, 1], [8, 8]]), model, "sum(score)")
            == 2.125
        )

    def test_raises_when_clustering_does_not_converge(self, spark, monkeypatch):
        poor_seeds = np.array([[0.0], [1.0]]), [{}]
        monkeypatch.setattr(lloyd, "seed_centres", lambda *_: poor_seeds)
        df = make_training_df(spark, np.arange(100).reshape(-1, 1))
        with pytest.raises(RuntimeError, match="did not settle"):
            lloyd.cluster(df, 1, [2], settled_share=0, max_iterations=1)

    def test_seeds_repeat_only_after_distinct_points_are_exhausted(self, spark):
        df = make_training_df(spark, [[0.1, 0.7]] * 50 + [[0.3, 0.3]] * 50 + [[0, 0]])
        centres, seed_rows = seed_centres(df, 4, 2)
        assert sorted(centres[:3].tolist()) == [[0, 0], [0.1, 0.7], [0.3, 0.3]]
        assert seed_rows[3] == seed_rows[0]
        assert seed_centres(df.repartition(5), 4, 2)[1] == seed_rows

    def test_second_seed_is_sampled_in_proportion_to_squared_distance(self, spark):
        df = make_training_df(spark, [[0]] * 2000 + [[1]] * 4 + [[2]]).coalesce(1)
        samples = map_concurrently(
            spark, lambda seed: seed_centres(df, 2, 1, seed), range(40)
        )
        seed_counts = Counter(centres[1, 0] for centres, _ in samples)
        assert 14 <= seed_counts[2] <= 26 and seed_counts[1] + seed_counts[2] >= 39


@pytest.mark.parametrize("n_weight_rows", [1, 100])
def test_dot_products_match_numpy_and_are_independent_of_row_position(n_weight_rows):
    rng, (features, _) = np.random.default_rng(0), make_two_class_data(3000, width=300)
    features[::50] = 0
    weights = rng.normal(size=(n_weight_rows, 300))
    indices = rng.integers(0, 3000, 1234)
    products = to_vectors(features).dot(weights)
    np.testing.assert_allclose(products, features @ weights.T, atol=1e-12)
    assert np.array_equal(to_vectors(features[indices]).dot(weights), products[indices])


def test_shard_and_task_counts_scale_with_row_count():
    row_counts = 1, 2001, 10**5, 32 * 10**9
    assert [shard_count(n, 2000) for n in row_counts] == [1, 2, 50, 16_000_000]
    assert [task_count(n, shard_count(n, 2000)) for n in row_counts] == [
        1,
        2,
        4,
        250_000,
    ]


def test_multiclass_bayes_salts_join_keys_to_avoid_skew(spark):
    entries = explode_salted_entries(
        make_training_df(spark, [[1, 0]] * 800), "draw", width=2
    )
    assert (
        max(row["count"] for row in entries.groupBy("bucket", "salt").count().collect())
        < 120
    )


def test_rejects_model_exceeding_broadcast_limit(monkeypatch):
    monkeypatch.setattr(base, "MAX_BROADCAST_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        LinearSvm.untrained(4096)
