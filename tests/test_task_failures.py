"""Check that results are unchanged when tasks fail partway through and are retried."""

import numpy as np
import pytest

from mailtide.models import MODEL_TYPES
from mailtide.operators.ordering import with_position
from mailtide.sources.scratch import ScratchDir
from mailtide.sources.sinks import AppendTable, route
from tests.helpers import (
    make_training_df,
    rows,
    make_two_class_data,
    inject_task_failures,
)


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_training_does_not_double_count_rows(spark, kind):
    df = make_training_df(spark, *make_two_class_data(5000, 8))
    initial_model = MODEL_TYPES[kind].untrained(8)
    baseline, retried = (
        initial_model.partial_fit(train_df, 5000)
        for train_df in (df, inject_task_failures(df))
    )
    np.testing.assert_allclose(
        retried.to_fields()["weights"], baseline.to_fields()["weights"]
    )


def test_positions_have_no_gaps_or_duplicates(spark):
    with ScratchDir(spark) as scratch:
        indexed_df, n_rows = with_position(
            inject_task_failures(spark.range(500)), ["id"], scratch
        )
        assert n_rows == indexed_df.filter("id = position").count() == 500


def test_routed_rows_are_written_exactly_once(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    route(inject_task_failures(spark.range(50)), 0, {table: "true"})
    assert rows(table.read()) == rows(spark.range(50))
