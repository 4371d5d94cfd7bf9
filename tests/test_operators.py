import numpy as np
import pytest

from mailtide.concurrency import flat_map_concurrently, prefetch
from mailtide.functions.draws import draw
from mailtide.functions.features import FeatureSettings
from mailtide.functions.vectors import unpack_vector
from mailtide.models import NaiveBayes
from mailtide.operators import reduction
from mailtide.operators.frames import aggregate, spread
from mailtide.operators.holdout import with_holdout
from mailtide.operators.ordering import aggregate_with_median, with_position
from mailtide.sources.scratch import ScratchDir
from mailtide.streaming import ticks
from mailtide.training.batching import build_equal_batches
from tests.helpers import rows


@pytest.fixture
def scratch(spark):
    """Yield a scratch directory. Disable AQE coalescing so small shuffles stay multi-partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key and most of those share a value."""
    return spark.range(3001).selectExpr(
        "id",
        "if(id % 2 = 0, 7, int(log2(id))) as key",
        "if(id % 2 = 0 and id > 900, 0.5d, sin(id)) as value",
    )


def test_positions_are_contiguous_when_hot_key_spans_partitions(skewed, scratch):
    indexed_df, n_rows = with_position(skewed, ["key", "value", "id"], scratch, ["key"])
    sorted_rows = sorted(indexed_df.select("key", "value", "id", "position").collect())
    assert [row.position for row in sorted_rows] == list(range(3001)) and n_rows == 3001
    assert sum("key=7" in path for path in indexed_df.inputFiles()) > 1


def test_median_matches_spark_builtin(skewed, scratch):
    actual = aggregate_with_median(
        skewed, "key", "count(*) as n", value="value", unique="id"
    )
    expected = aggregate(skewed, ["key"], "count(*)", "median(value)")
    assert np.array(rows(actual)) == pytest.approx(np.array(rows(expected)))


def test_holdout_selects_lowest_fifth_of_draws_per_key(skewed):
    df = skewed.select("id", "key", draw("id").alias("draw"))
    window = "over (partition by key{})".format
    holdout_expr = (
        f"rank() {window(' order by draw')} <= ceil(count(*) {window('')} / 5)"
    )
    assert rows(with_holdout(df.repartition(3), ["key"])) == rows(
        df.selectExpr("*", holdout_expr)
    )


@pytest.mark.parametrize("n_mails", [4, 103])
def test_equal_batches_follow_arrival_order(spark, scratch, n_mails):
    examples = spark.range(n_mails).selectExpr(
        "id * 3 - 1000 * (id div 50) as mail_id",
        "int(id div 50) as batch_no",
        "'1' as label",
        "repeat('word ', int(id) + 1) as message",
    )
    tables = build_equal_batches(
        examples, FeatureSettings(n_buckets=1, normalise=False), [2, 6], scratch
    )
    for n_batches, table in tables.items():
        assignments = table.rows.select(
            unpack_vector(table.rows.features)["values"][0] - 1, "batch"
        )
        assert dict(assignments.collect()) == {
            p: p * n_batches // n_mails for p in range(n_mails)
        }
        sizes = aggregate(
            table.rows, ["batch"], "count_if(not is_holdout)", "count_if(is_holdout)"
        )
        assert rows(sizes) == table.sizes
        assert table.fit(NaiveBayes.untrained(1)).rows_seen == sum(
            s.n_train for s in table.sizes
        )


def test_tick_batches_hold_out_one_fifth_and_chunk_duplicates(spark, monkeypatch):
    monkeypatch.setattr(ticks, "_TICKS_PER_PAGE", 2)
    landed_df = spark.range(1403).selectExpr(
        "id div 700 as tick",
        "xxhash64(least(id, 700)) as draw",
        "'1' as label",
        "0 as features",
    )
    actual = []
    for batch in ticks.iter_tick_batches(landed_df, hold_out=True):
        pdf = batch.rows.toPandas()
        assert batch.n_holdout == pdf.is_holdout.sum() == len(pdf) - batch.n_train
        actual.append((batch.key, batch.n_holdout, pdf.draw.value_counts().max()))
    assert actual == [(0, 140, 1), (1, 140, ticks.DUPLICATE_CHUNK_SIZE), (2, 1, 3)]


def test_sum_partitions_with_tree_reduction(spark, monkeypatch):
    def count_and_sum(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return np.array([len(ids), sum(ids)])

    monkeypatch.setattr(reduction, "MAX_MERGE_BYTES", 1)
    monkeypatch.setattr(reduction, "MAX_COLLECT_BYTES", 1)
    total = reduction.sum_partitions(
        spark.range(0, 100, 1, 11), count_and_sum, np.zeros(2)
    )
    assert total.tolist() == [100, 4950]


@pytest.mark.parametrize(
    ("n_rows", "is_spread"), [(100, False), (10**6, True), (10**9, False)]
)
def test_only_medium_sized_scans_are_repartitioned(spark, n_rows, is_spread):
    df = spark.range(n_rows, numPartitions=1)
    assert (spread(df) is not df) == is_spread


def test_concurrency_helpers_preserve_order_and_propagate_errors(spark):
    def failing_generator():
        yield from (1, 2)
        raise KeyError

    consumed = []
    with pytest.raises(KeyError):
        consumed.extend(prefetch(spark, failing_generator()))
    assert consumed == [1, 2]
    assert flat_map_concurrently(spark, range, [2, 0, 3]) == [0, 1, 0, 1, 2]
