"""Test near-duplicate detection and fingerprinting against brute-force pairwise comparison."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import collect_set, lit

from mailtide.llm import linking, near_dedup, spot_signatures
from mailtide.llm.linking import connected_components
from mailtide.llm.spot_signatures import (
    edit_sensitivity,
    cluster_by_fingerprint,
    jaccard_similarity,
)
from mailtide.sources.scratch import ScratchDir
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, generate_text


def spots(text):
    words = re.findall(r"(?:[^\W_]|[̀-ͯ])+", text.lower())
    content_positions = [
        pos
        for pos, word in enumerate(words)
        if word not in spot_signatures.COMMON_WORDS
    ]
    signatures = {
        (
            words[pos - 1],
            *(words[word_pos] for word_pos in content_positions[i : i + 2]),
        )
        for i, pos in enumerate(content_positions)
        if pos and words[pos - 1] in spot_signatures.COMMON_WORDS
    }
    return signatures or {tuple(words[pos : pos + 3]) for pos in range(len(words))}


def pruned_jaccard(left, right):
    if min(len(left), len(right)) < 0.05 * max(len(left), len(right)):
        return 0
    return len(left & right) / len(left | right) if left else 1


class TestNearDuplicates:
    def test_matches_brute_force_on_edge_cases(self, odd_docs, odd_rows):
        shingle_sets = [
            (i, brute_force.make_shingles(text))
            for i, text in brute_force.drop_null_ids(odd_rows)
        ]
        components = brute_force.similarity_components(shingle_sets, 75)
        expected = sorted(
            (i, len(shingles), components[i], components[i] == i)
            for i, shingles in shingle_sets
        )
        clusters_df = near_dedup.cluster_near_duplicates(odd_docs, block_bytes=100_000)
        assert sorted(clusters_df.collect()) == expected

    def test_finds_non_leader_edges_across_tiles(self, spark, monkeypatch):
        """Texts are sliding windows of words; some steps put similarity just below the threshold."""
        monkeypatch.setattr(linking, "TILE_WEIGHT", 600)
        words = generate_text("drift", 900).split(" ")
        steps = [2, 10, 3, 10, 10, 1, 11] * 9
        starts = random.Random(0).sample(list(accumulate(steps)), len(steps))
        rows = [
            (doc_id, " ".join(words[start : start + 74]))
            for doc_id, start in enumerate(starts)
        ]
        shingle_sets = [
            (doc_id, brute_force.make_shingles(text)) for doc_id, text in rows
        ]
        expected = brute_force.similarity_components(shingle_sets, 75)
        clusters_df = near_dedup.cluster_near_duplicates(make_documents_df(spark, rows))
        assert dict(clusters_df.select("doc_id", "component_id").collect()) == expected
        assert len(set(expected.values())) == 10

    def test_does_not_broadcast_texts_or_edges(self, spark, broadcast_keys):
        """Near-duplicates compress so well that file size underestimates their in-memory size."""
        rows = [(n, f"{generate_text('family', 80)} {n}") for n in range(20)]
        clusters_df = near_dedup.cluster_near_duplicates(make_documents_df(spark, rows))
        assert [
            row.component_id for row in ScratchDir(spark).store(clusters_df).collect()
        ] == [0] * 20
        assert broadcast_keys <= {"leader"}

    def test_shared_passage_does_not_cause_all_pairs_comparison(
        self, spark, monkeypatch
    ):
        """The shared passage's keys group all texts under a few leaders, spanning many tiles."""
        monkeypatch.setattr(linking, "TILE_WEIGHT", 2000)
        row_count = spark.sparkContext.accumulator(0)
        original_links = near_dedup._links

        def counting_links(width, min_percent, batches):
            batches = list(batches)
            row_count.add(sum(batch.num_rows for batch in batches))
            return original_links(width, min_percent, iter(batches))

        def measure_rows_per_text(n_texts):
            texts = (
                f"{generate_text('passage', 50)} {generate_text(n // 2, 70)} {n}"
                for n in range(n_texts)
            )
            row_count.value = 0
            clusters_df = near_dedup.cluster_near_duplicates(
                make_documents_df(spark, list(enumerate(texts)))
            )
            components = dict(clusters_df.select("doc_id", "component_id").collect())
            assert components == {n: n - n % 2 for n in range(n_texts)}
            return row_count.value / n_texts

        monkeypatch.setattr(near_dedup, "_links", counting_links)
        assert measure_rows_per_text(1200) < 1.5 * measure_rows_per_text(300)

    def test_handles_empty_input_and_blank_documents(self, no_docs, blank_docs):
        assert near_dedup.cluster_near_duplicates(no_docs).collect() == []
        singletons_df = near_dedup.cluster_near_duplicates(blank_docs)
        assert sorted(singletons_df.collect()) == [(1, 0, 1, True), (2, 0, 2, True)]

    def test_signatures_share_a_key_within_max_distance(self, spark):
        rng = random.Random(0)
        base = [rng.getrandbits(60) for _ in range(32)]

        def perturb_signature(n_errors):
            """Spread the errors evenly to leave as few matching chunks as possible."""
            chunks = list(base)
            for chunk_index in range(32):
                for pos in rng.sample(range(5), (n_errors + chunk_index) // 32):
                    chunks[chunk_index] ^= rng.choice([1, 2048, 4095]) << 12 * pos
            return n_errors, chunks

        sketches_df = spark.createDataFrame(
            map(perturb_signature, range(66)), "n int, sketch array<bigint>"
        )
        keys = dict(
            near_dedup.probe_keys(sketches_df)
            .groupBy("n")
            .agg(collect_set("key"))
            .collect()
        )
        assert [n for n in range(66) if set(keys[n]) & set(keys[0])] == list(range(64))


class TestLinking:
    def test_shuffled_chain_forms_one_component(self, spark):
        chain = random.Random(0).sample(range(10, 30), 20)
        edges = [*zip(chain, chain[1:]), (2, 1), (1, 2), (5, 5)]
        edges_df = spark.createDataFrame(edges, "doc_id bigint, other bigint")
        components_df = connected_components(edges_df, ScratchDir(spark))
        assert sorted(components_df.collect()) == [
            (2, 1),
            *((n, 10) for n in range(11, 30)),
        ]


class TestFingerprints:
    def test_edit_sensitivity_handles_edge_cases_without_python_udfs(
        self, odd_docs, odd_rows
    ):
        rows = sorted(brute_force.drop_null_ids(odd_rows))
        expected = []
        for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1]):
            edited_text = (
                text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
            )
            signatures = spots(text)
            similarities = (
                pruned_jaccard(signatures, spots(other))
                for other in (edited_text, next_text)
            )
            expected.append((doc_id, text, edited_text, len(signatures), *similarities))
        result_df = edit_sensitivity(odd_docs)
        result_rows = sorted(result_df.collect())
        actual = [
            (*row[:3], len(row.fingerprint.split()), *row[5:]) for row in result_rows
        ]
        assert actual == sorted(expected)
        text_fingerprints = {
            pair for row in result_rows for pair in zip(row[1:3], row[3:5])
        }
        assert len(text_fingerprints) == len(dict(text_fingerprints))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|InArrow|SinglePartition|Join", plan)

    def test_pruning_does_not_change_clusters(self, odd_docs, odd_rows):
        signature_sets = [
            (doc_id, spots(text))
            for doc_id, text in brute_force.drop_null_ids(odd_rows)
        ]
        components = brute_force.similarity_components(signature_sets, 75)
        expected = sorted((doc_id, components[doc_id]) for doc_id, _ in signature_sets)
        assert sorted(cluster_by_fingerprint(odd_docs).collect()) == expected

    @pytest.mark.parametrize(("n_shared", "expected"), [(3, 0.75), (2, 0)])
    def test_size_filter_prunes_only_below_threshold(self, spark, n_shared, expected):
        similarity = jaccard_similarity(
            lit([1, 2, 3, 4]), lit([1, 2, 3][:n_shared]), 0.75
        )
        assert spark.range(1).select(similarity).first()[0] == expected

    def test_single_document_is_compared_with_itself(self, spark, no_docs):
        (row,) = edit_sensitivity(make_documents_df(spark, [(4, "the abc")])).collect()
        assert (row.edited_text, row.near_next) == ("the the", 1)
        assert (
            edit_sensitivity(no_docs).collect()
            == cluster_by_fingerprint(no_docs).collect()
            == []
        )
