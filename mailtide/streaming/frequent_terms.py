"""Find the most frequent spam and ham terms using lossy counting (Manku and Motwani 2002)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtide.functions.features import FeatureSettings
from mailtide.functions.labels import HAM, HAS_KNOWN_LABEL, IS_SPAM, SPAM
from mailtide.operators.frames import aggregate, create_small_dataframe
from mailtide.operators.term_totals import partial_term_totals
from mailtide.sources.scratch import ScratchDir
from mailtide.streaming.job import StreamJob

_STATE_SCHEMA = (
    "label string, term string, occurrences bigint, missed bigint, class_total bigint"
)


class FrequentTerms(StreamJob):
    """Counts terms per label, pruning rare terms to keep the state small.

    Terms are undercounted by at most ``error`` times the label's total. Each epoch of
    ``term_counts`` is a full state snapshot after a micro-batch. Rejected records are dropped,
    not quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: FeatureSettings,
        error: float = 0.0002,
    ):
        super().__init__(spark, folder)
        self.settings, self.error = settings, error
        self._states = self.append_table("term_counts", _STATE_SCHEMA)

    def process(self, lines_df: DataFrame, epoch: int) -> None:
        if self._states.has(epoch):
            return
        labelled_df = self.parse(lines_df).filter(HAS_KNOWN_LABEL)
        terms_df = partial_term_totals(labelled_df, self.settings, "label")
        updates_df = terms_df.selectExpr(
            "key as label", "term", "occurrences", "occurrences as added"
        )
        merged_df = aggregate(
            updates_df.unionByName(self.state(epoch - 1), allowMissingColumns=True),
            ["label", "term"],
            "sum(occurrences) as occurrences",
            "max(missed) as missed",
            "ifnull(max(class_total), 0) as before",
            "ifnull(sum(added), 0) as added",
        )
        with ScratchDir(self.spark) as scratch:
            self._states.append(
                self._forget_rare_terms(scratch.store(merged_df)), epoch
            )

    def state(self, epoch: int | None = None) -> DataFrame:
        """Return the state snapshot for ``epoch``, defaulting to the latest."""
        epoch = self._states.last_epoch() if epoch is None else epoch
        return self._states.read_epochs(*[epoch] * (epoch >= 0))

    def frequent(self, share: float = 0.001) -> DataFrame:
        """Return all terms that make up at least ``share`` of their label's total.

        May include false positives, but none with a frequency below ``share - error``.
        """
        candidates_df = self.state().filter(
            f"occurrences + missed >= {share} * class_total"
        )
        return candidates_df.select("label", "term", "occurrences", "class_total")

    def _forget_rare_terms(self, merged_df: DataFrame) -> DataFrame:
        totals = aggregate(merged_df, ["label"], "max(before)", "sum(added)").collect()
        previous_totals = {label: previous for label, previous, _ in totals}
        new_totals = {label: previous + added for label, previous, added in totals}
        # A term new to the state may have been pruned earlier with up to this many occurrences.
        max_error_expr = f"ifnull(missed, floor({self.error}d * {_label_lookup_expr(previous_totals)})) as missed"
        counts_df = merged_df.filter("term is not null").selectExpr(
            "label",
            "term",
            "occurrences",
            max_error_expr,
            f"{_label_lookup_expr(new_totals)} as class_total",
        )
        retained_df = counts_df.filter(
            f"occurrences + missed > {self.error}d * class_total"
        )
        # A row with a null term preserves a label's total even if all its terms are pruned.
        totals_df = create_small_dataframe(
            self.spark, new_totals.items(), "label string, class_total bigint"
        )
        return retained_df.unionByName(totals_df, allowMissingColumns=True)


def _label_lookup_expr(values_by_label: dict[str, int]) -> str:
    return f"if({IS_SPAM}, {values_by_label.get(SPAM, 0)}L, {values_by_label.get(HAM, 0)}L)"
