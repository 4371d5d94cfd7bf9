"""Select a reproducible random holdout of exactly 20% of each batch, rounded up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mailtide.operators.frames import aggregate

HOLDOUT_ONE_IN = 5
_BIN_BITS = 20


def holdout_size(n_rows: int) -> int:
    return -(-n_rows // HOLDOUT_ONE_IN)


def compute_holdout_thresholds(
    df: DataFrame, by: Sequence[str], copies: str = "1L"
) -> DataFrame:
    """Return ``n_rows`` and the threshold ``cut`` per batch; ``draw <= cut`` selects the holdout.

    ``draw`` must be unique within a batch, but a row may represent several ``copies``. ``n_spare``
    counts the copies at the threshold that exceed the holdout size, and ``most_copies`` is the
    batch's maximum ``copies``. To avoid sorting a whole batch, a histogram with a million bins
    locates the threshold and only that bin is ranked. For up to a trillion rows, no task processes
    more than about a million draws.
    """
    keys = ", ".join(by)
    binned = df.selectExpr(
        *by, "draw", f"{copies} as copies", f"draw >> {64 - _BIN_BITS} as bin"
    )
    aggs = "sum(copies) as n_in_bin", "max(copies) as most_in_bin"
    histogram = aggregate(binned, [*by, "bin"], *aggs).selectExpr(
        "*",
        f"sum(n_in_bin) over (partition by {keys}) as n_rows",
        f"max(most_in_bin) over (partition by {keys}) as most_copies",
        f"sum(n_in_bin) over (partition by {keys} order by bin) - n_in_bin as n_below",
    )
    target_rank = (
        f"(n_rows + {HOLDOUT_ONE_IN - 1}) div {HOLDOUT_ONE_IN} - n_below as wanted"
    )
    threshold_bins = histogram.selectExpr("*", target_rank).filter(
        "wanted between 1 and n_in_bin"
    )
    excess_expr = (
        f"sum(copies) over (partition by {keys}, bin order by draw) - wanted as n_spare"
    )
    return (
        binned.join(threshold_bins, [*by, "bin"])
        .selectExpr("*", excess_expr)
        .filter("n_spare between 0 and copies - 1")
        .selectExpr(*by, "n_rows", "draw as cut", "n_spare", "most_copies")
    )


def with_holdout(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add an ``is_holdout`` flag. ``draw`` must be unique within each batch."""
    thresholds = compute_holdout_thresholds(df, by)
    return df.join(thresholds, list(by)).selectExpr(
        *df.columns, "draw <= cut as is_holdout"
    )
