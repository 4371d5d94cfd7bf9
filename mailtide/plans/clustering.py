"""K-means clustering jobs for the mail archives and dense vectors."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mailtide.functions.draws import draw
from mailtide.functions.labels import HAM, IS_HAM, IS_SPAM, SPAM
from mailtide.functions.vectors import from_dense
from mailtide.models import KMeans, lloyd
from mailtide.models.explanations import top_terms_by_cluster
from mailtide.models.kmeans import N_CLUSTERS, seed_centres
from mailtide.models.scoring import score, score_all
from mailtide.operators import metrics
from mailtide.operators.frames import aggregate, cached, create_small_dataframe, spread
from mailtide.operators.mails import select_model_input, with_features
from mailtide.sources.catalog import Catalog
from mailtide.sources.model_store import ModelStore, ModelVersion
from mailtide.sources.scratch import ScratchDir, resolve_job_folder
from mailtide.training.batching import build_archive_batches

TOP_TERMS = 20
MAX_REFINEMENTS = 20
CLUSTER_COUNTS = (1, 2, 4, 8, 16)
EMBEDDING_WIDTH, EMBEDDING_CLUSTERS = 64, 10


def kmeans_seed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mails that k-means++ samples from the first batch as initial centroids.

    ``potential`` is the batch's sum of squared distances to the nearest centroid selected so far.
    """
    catalog = Catalog(spark, data_dir)
    schema = "cluster int, mail_id bigint, batch_no int, n_candidates bigint, potential double"
    mails = catalog.valid_mails("train_mails")
    batch_no = mails.agg(F.min("batch_no")).collect()[0][0]
    if batch_no is None:
        return create_small_dataframe(spark, [], schema)
    first_batch = with_features(
        mails.filter(f"batch_no = {batch_no}"), catalog.settings
    )
    with cached(_with_sampling_key(first_batch, "mail_id")) as candidates:
        centres, seed_rows = seed_centres(
            candidates, N_CLUSTERS, catalog.settings.n_buckets
        )
        models = {
            str(cluster): KMeans.at(centres[: cluster + 1])
            for cluster in range(N_CLUSTERS)
        }
        scored = score_all(candidates, models)
        totals = aggregate(scored, ["int(model)"], "count(*)", "sum(score)").collect()
    rows = [
        (cluster, seed_rows[cluster]["mail_id"], batch_no, *sums)
        for cluster, *sums in totals
    ]
    return create_small_dataframe(spark, rows, schema)


def kmeans_partial_fit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the saved centroids with mini-batch k-means and save a new model version."""
    catalog = Catalog(spark, data_dir)
    with ScratchDir(spark) as scratch:
        batches = build_archive_batches(catalog.mail_features("train_mails"), scratch)
        model = batches.fit(catalog.current_model("kmeans"))
    version = ModelVersion(
        model, catalog.saved_models.next_version_no("kmeans"), catalog.settings
    )
    ModelStore(spark, f"{resolve_job_folder(spark, out)}/models").save(version)

    clusters, buckets = np.indices(model.centres.shape, np.int32).reshape(2, -1)
    columns = {
        "cluster": clusters,
        "bucket": buckets,
        "coordinate": model.centres.ravel(),
    }
    return spark.createDataFrame(
        pa.table(columns | {"total_count": model.counts[clusters]})
    )


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test mail's nearest saved cluster and squared distance to its centroid."""
    catalog = Catalog(spark, data_dir)
    scored = score(catalog.mail_features("test_mails"), catalog.current_model("kmeans"))
    return scored.selectExpr(
        "mail_id", "int(prediction) as cluster", "score as squared_distance"
    )


def kmeans_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's negative inertia on each archive batch to detect drift."""
    catalog = Catalog(spark, data_dir)
    model = catalog.current_model("kmeans")
    return aggregate(
        score(catalog.mail_features("train_mails"), model),
        ["batch_no"],
        "count(*) as n_mails",
        *(
            f"count_if(prediction = '{cluster}') as size_{cluster}"
            for cluster in model.outputs
        ),
        "0 - sum(score) as neg_inertia",
        "avg(score) as mean_squared_distance",
    )


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cluster to its majority training label and return a test classification report."""
    catalog = Catalog(spark, data_dir)
    model = catalog.current_model("kmeans")
    is_mostly_spam = f"count_if({IS_SPAM}) > count_if({IS_HAM})"
    assignments = score(catalog.example_features("train_mails"), model)
    spam_flags = aggregate(assignments, ["prediction"], is_mostly_spam).collect()
    in_spam_cluster = col("prediction").isin(
        [cluster for cluster, is_spam in spam_flags if is_spam]
    )
    scored = score(catalog.example_features("test_mails"), model)
    predictions = scored.withColumn(
        "prediction", when(in_spam_cluster, SPAM).otherwise(HAM)
    )
    return metrics.class_report(metrics.confusion_counts(predictions))


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms for each saved cluster."""
    catalog = Catalog(spark, data_dir)
    mails = catalog.valid_mails("train_mails")
    model = catalog.current_model("kmeans")
    return top_terms_by_cluster(
        mails, catalog.settings, model, TOP_TERMS, ScratchDir(spark)
    )


def kmeans_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Lloyd's algorithm on the full archive, starting from the saved centroids.

    Stops when no cluster assignment changes, or after 20 iterations.
    """
    catalog = Catalog(spark, data_dir)
    rows = []
    with cached(select_model_input(catalog.mail_features("train_mails"))) as mails:
        iterations = lloyd.iterations(mails, catalog.current_model("kmeans").centres)
        for iteration_no, totals in enumerate(islice(iterations, MAX_REFINEMENTS), 1):
            cluster_stats = enumerate(zip(totals.sizes, totals.joined, totals.inertia))
            rows += [
                (iteration_no, cluster, *stats) for cluster, stats in cluster_stats
            ]
    schema = (
        "round_no int, cluster int, n_mails bigint, n_joined bigint, inertia double"
    )
    return create_small_dataframe(spark, rows, schema)


def kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    convergence_fraction: float = lloyd.CONVERGENCE_FRACTION,
) -> DataFrame:
    """Compute each cluster's size, spam count and inertia for k = 1, 2, 4, 8 and 16.

    Use this to check whether two clusters are enough. Iteration stops when at most
    ``convergence_fraction`` of the mails would be reassigned.
    """
    catalog = Catalog(spark, data_dir)
    with cached(
        _with_sampling_key(catalog.example_features("train_mails"), "mail_id", "label")
    ) as examples:
        models_by_k = lloyd.cluster(
            examples, catalog.settings.n_buckets, CLUSTER_COUNTS, convergence_fraction
        )
        cluster_stats = aggregate(
            score_all(examples, {str(k): model for k, model in models_by_k.items()}),
            ["int(model) as k", "int(prediction) as cluster"],
            "count(*) as n_mails",
            f"count_if({IS_SPAM}) as n_spam",
            "sum(score) as inertia",
        )
        return spark.createDataFrame(cluster_stats.toArrow())


def kmeans_dense_vectors(
    spark: SparkSession,
    data_dir: str,
    convergence_fraction: float = lloyd.CONVERGENCE_FRACTION,
) -> DataFrame:
    """Cluster the valid ``embeddings`` with k = 10 and return assignments and squared distances.

    Iteration stops when at most ``convergence_fraction`` of the vectors would be reassigned.
    """
    is_finite = "value -> ifnull(abs(value) < float('inf'), false)"
    is_valid = f"size(embedding) = {EMBEDDING_WIDTH} and forall(embedding, {is_finite})"
    valid_embeddings = spread(
        Catalog(spark, data_dir).table("embeddings").filter(is_valid)
    )
    vectors = valid_embeddings.withColumn("features", from_dense(col("embedding")))
    with cached(_with_sampling_key(vectors, "vec_id")) as df:
        models_by_k = lloyd.cluster(
            df, EMBEDDING_WIDTH, [EMBEDDING_CLUSTERS], convergence_fraction
        )
    return score(vectors, models_by_k[EMBEDDING_CLUSTERS]).selectExpr(
        "vec_id", "int(prediction) as cluster", "score as squared_distance"
    )


def _with_sampling_key(df: DataFrame, id_col: str, *extra_cols: str) -> DataFrame:
    return select_model_input(df, id_col, *extra_cols, draw(id_col).alias("draw"))
