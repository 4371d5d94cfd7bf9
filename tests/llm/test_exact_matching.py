"""Test byte and word-window deduplication and benchmark decontamination against brute force."""

import random

import pytest

from mailtide.llm import suffix_dedup
from mailtide.llm.decontamination import find_contamination
from mailtide.llm.substring_dedup import (
    doubling_lengths,
    remove_repeated_windows,
    find_repeated_spans,
)
from mailtide.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import inject_task_failures
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, make_documents_df, generate_text

ITEM_SCHEMA = "item_id bigint, text string"


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def collect_removed_bytes(docs, **options):
    rows = remove_repeated_bytes(docs, **options).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    )


class TestRepeatedBytes:
    def test_edge_cases_match_brute_force(self, odd_docs, odd_rows):
        assert collect_removed_bytes(odd_docs) == brute_force.repeated_bytes(
            odd_rows, 200
        )

    @pytest.mark.parametrize(("window", "crowd"), [(17, 254), (24, 1)])
    def test_dense_repeats_with_small_blocks_and_task_retries(
        self, spark, monkeypatch, window, crowd
    ):
        monkeypatch.setattr(suffix_dedup, "_STRETCH_BYTES", 20)
        monkeypatch.setattr(suffix_dedup, "_MERGE_BYTES", 300)
        rng = random.Random(window)
        texts = [
            "".join(rng.choices("ab", [3, 1], k=rng.randrange(200))) for _ in range(90)
        ]
        rows = list(
            enumerate(
                [*texts, generate_text(1, 60), "a" + generate_text(1, 50), "b" * 600]
            )
        )
        options = {"window_bytes": window, "crowd": crowd, "block_bytes": 3000}
        actual = collect_removed_bytes(
            inject_task_failures(make_documents_df(spark, rows)), **options
        )
        assert actual == brute_force.repeated_bytes(rows, window)

    def test_whole_characters_option_preserves_valid_utf8(self, spark):
        docs = make_documents_df(spark, [(1, "aé12345678äb"), (2, "cũ12345678öd")])
        actual = collect_removed_bytes(docs, window_bytes=8, whole_characters=True)
        assert actual == [(1, 14, [(1, 13)], b"ab"), (2, 14, [(1, 13)], b"cd")]

    def test_handles_empty_and_blank_input(self, no_docs, blank_docs):
        assert collect_removed_bytes(no_docs) == []
        assert collect_removed_bytes(blank_docs) == [(1, 0, [], b""), (2, 0, [], b"")]


class TestRepeatedWindows:
    def test_edge_cases_match_brute_force(self, odd_docs, odd_rows):
        actual = remove_repeated_windows(
            inject_task_failures(odd_docs), block_bytes=100_000
        )
        assert collect_sorted(actual) == brute_force.repeated_windows(odd_rows, 13)

    def test_separately_repeated_subwindows_are_not_duplicates(self, spark):
        rng = random.Random(0)
        rows = [
            (n, " ".join(rng.choices("abc", k=rng.randrange(30)))) for n in range(80)
        ]
        actual = remove_repeated_windows(
            make_documents_df(spark, rows), 7, seed_words=1, block_bytes=4000
        )
        assert collect_sorted(actual) == brute_force.repeated_windows(rows, 7)
        assert (
            actual._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ReusedExchange")
            == 4
        )

    def test_span_window_doubles_until_no_repeats_remain(self, odd_docs, odd_rows):
        actual = collect_sorted(find_repeated_spans(odd_docs, block_bytes=100_000))
        assert actual == brute_force.repeated_spans(odd_rows, 13)
        assert {row[-1] for row in actual} == {13, 26, 52, 104, 208}

    def test_lengths_double_up_to_window_size(self):
        assert doubling_lengths(4, 13) == [4, 8, 13] and doubling_lengths(4, 3) == [3]

    def test_handles_empty_and_blank_input(self, no_docs, blank_docs):
        assert collect_sorted(remove_repeated_windows(no_docs)) == []
        assert collect_sorted(remove_repeated_windows(blank_docs)) == [
            (1, 0, 0, ""),
            (2, 0, 0, ""),
        ]
        assert (
            collect_sorted(find_repeated_spans(no_docs))
            == collect_sorted(find_repeated_spans(blank_docs))
            == []
        )


class TestContamination:
    @pytest.mark.parametrize("part_bytes", [1 << 20, 500])
    def test_corpus_and_benchmark_edge_cases_match_brute_force(
        self, spark, odd_docs, odd_rows, part_bytes
    ):
        items = [
            (10, generate_text("passage", 60).upper()),
            (9, generate_text("passage", 25)),
            (9, "ONE"),
        ]
        items += [
            (1, "two, words!"),
            (2, "la " * 12),
            (3, None),
            (4, "..."),
            (5, generate_text("new", 30)),
        ]
        items += [
            (None, generate_text(31, 12)),
            (6, apply_random_edits(generate_text("base", 40), 0, 2)),
            (1, "two, words!"),
        ]
        benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
        actual = find_contamination(odd_docs, benchmark, part_bytes=part_bytes)
        assert collect_sorted(actual) == brute_force.contamination(odd_rows, items, 10)

    def test_matches_stay_within_documents_and_partial_matches_need_lower_threshold(
        self, spark
    ):
        rows = [
            (1, "x a b c"),
            (2, "d e f x"),
            (3, "x a b c x e f x"),
            (4, "a b x d x f"),
        ]
        docs = make_documents_df(spark, rows).coalesce(1)
        benchmark = spark.createDataFrame([(7, "a b c d e f")], ITEM_SCHEMA)
        for threshold, expected in (
            (1, []),
            (0.6, [(3, 8, [1, 2, 3, 4, 5, 6], ["7"])]),
        ):
            actual = find_contamination(docs, benchmark, min_containment=threshold)
            assert collect_sorted(actual.filter("size(hit_words) > 0")) == expected

    def test_empty_tables(self, spark, no_docs, blank_docs):
        benchmark = spark.createDataFrame([(1, "word")], ITEM_SCHEMA)
        assert collect_sorted(find_contamination(no_docs, benchmark)) == []
        unmatched_df = find_contamination(blank_docs, benchmark.limit(0))
        assert collect_sorted(unmatched_df) == [(1, 0, [], []), (2, 0, [], [])]
