"""Test the executor-side array kernels against plain Python on generated input."""

import re
from collections import defaultdict
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailtide.llm import arrays, bwt, tokens
from mailtide.llm.grammar import Grammar
from mailtide.llm.packing import partition_by_differencing, plan_windows
from mailtide.llm.words import ALPHANUMERIC, Words
from tests.llm import brute_force, corpora

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
small_alphabet_bytes = st.lists(
    st.sampled_from(b"\0a\xff"), min_size=1, max_size=40
).map(bytes)


@fast_settings
@given(st.lists(st.tuples(st.integers(-5, 30), st.integers(0, 9))))
def test_interval_mask_matches_union_of_intervals(intervals):
    starts, sizes = np.array(intervals, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= pos < start + size for start, size in intervals)
        for pos in range(25)
    ]
    assert arrays.interval_mask(starts, starts + sizes, 25).tolist() == expected


@fast_settings
@given(st.lists(st.sampled_from([0, 1, 2, 3, 2**63, 2**63 + 1, 2**64 - 1])))
def test_hash_groups_distinguish_hashes_differing_only_in_low_bits(hashes):
    groups = arrays.HashGroups(np.array(hashes, np.uint64))
    assert groups.order.tolist() == sorted(range(len(hashes)), key=hashes.__getitem__)
    assert groups.spread(groups.sizes).tolist() == list(map(hashes.count, hashes))


@fast_settings
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from([*"aB9_é \n\0", "long" * 12])).map("".join)
    )
)
def test_word_tokenization_and_hashing(texts):
    words = Words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    expected = [
        brute_force.ALPHANUMERIC.findall(brute_force.ascii_lower(text))
        for text in texts
    ]
    assert words.joined(np.ones(len(words), bool)).to_pylist() == list(
        map(" ".join, expected)
    )
    all_words = sum(expected, [])
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


@fast_settings
@given(
    st.lists(
        st.lists(small_alphabet_bytes, min_size=1, max_size=3), min_size=1, max_size=4
    )
)
def test_bwt_merge_returns_sorted_suffixes_and_common_prefix_lengths(shards):
    transforms, suffixes = [], []
    for strings in shards:
        symbols = bwt.to_symbols(
            b"".join(strings), arrays.sizes_to_offsets(list(map(len, strings)))
        )
        last_column, suffix_array = bwt.compute_bwt(symbols)
        assert suffix_array.tolist() == sorted(
            range(len(symbols)), key=lambda pos: symbols[pos:].tolist()
        )
        transforms.append(last_column)
        shard_suffixes = (symbols[start:].tolist() for start in suffix_array)
        suffixes += [
            suffix[: suffix.index(bwt.END_SYMBOL)][:11] for suffix in shard_suffixes
        ]
    merged = bwt.merge(transforms, depth=11)
    assert [suffixes[row] for row in merged.rows] == sorted(suffixes)
    lcp_lengths = (len(commonprefix(pair)) for pair in pairwise(sorted(suffixes)))
    expected = [
        max(length for length in (0, 1, 2, 4, 8, 11) if length <= n)
        for n in lcp_lengths
    ]
    assert merged.common[1:].tolist() == expected


@fast_settings
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=8), st.integers(1, 7))
def test_prefix_intervals_group_positions_of_equal_windows(strings, depth):
    offsets = arrays.sizes_to_offsets(list(map(len, strings)))
    expected = defaultdict(list)
    for offset, string in zip(offsets, strings):
        for pos in range(len(string) - depth + 1):
            expected[string[pos : pos + depth]].append(offset + pos)
    positions, starts = bwt.prefix_intervals(
        b"".join(strings), offsets, depth, shard_symbols=30
    )
    actual = [sorted(group) for group in np.split(positions, starts)[1:]]
    assert sorted(actual) == sorted(expected.values())


@fast_settings
@given(
    st.lists(st.sampled_from([0, 7, 70_000]), max_size=300), *[st.integers(0, 99)] * 2
)
def test_grammar_round_trips_any_range(ids, start, stop):
    grammar = Grammar.from_fields(
        Grammar.compress(np.array(ids, np.uint32), 2, 0).to_fields()
    )
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_grammar_compresses_repeats_and_widens_symbol_dtype_when_needed():
    for ids in (np.full(4096, 9), np.tile(np.arange(50), 200)):
        grammar = Grammar.compress(ids)
        assert len(grammar.sequence) + 2 * len(grammar.rules) < 130
    large_vocab_ids = np.tile(np.arange(70_000), 2)
    assert np.array_equal(
        Grammar.from_fields(Grammar.compress(large_vocab_ids, 2).to_fields()).expand(),
        large_vocab_ids,
    )


def test_partition_by_differencing_matches_textbook_examples():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(partition_by_differencing(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(partition_by_differencing(sizes, 3), sizes)) == [
        8,
        11,
        11,
    ]


def test_packing_adds_windows_before_splitting_documents():
    unsplit = plan_windows(np.array([6, 6, 6]), capacity=10, max_padding=1)
    assert unsplit.size.tolist() == [6, 6, 6] and len(set(unsplit.window)) == 3
    assert (
        len(set(plan_windows(np.array([6, 6, 6]), capacity=10, max_padding=0).window))
        == 2
    )


@fast_settings
@given(st.lists(st.integers(1, 40), min_size=1), st.sampled_from([0, 0.1]))
def test_packed_chunks_cover_documents_within_capacity_and_padding_limits(
    lengths, max_padding
):
    chunks = plan_windows(np.array(lengths), 16, max_padding)
    positions = [
        (doc, start + pos)
        for doc, start, size, _ in zip(*chunks)
        for pos in range(size)
    ]
    assert positions == [
        (doc, pos) for doc, length in enumerate(lengths) for pos in range(length)
    ]
    window_sizes = np.bincount(chunks.window, chunks.size)
    assert window_sizes.max() <= 16 and len(window_sizes) <= -(-sum(lengths) // 16) * (
        1 + max_padding
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 6)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_IDS", 500)
    path = tokens.resolve_tokenizer_path(name)
    encoder = tokens.Encoder(path, end_id=2)
    tokenizer = Tokenizer.from_file(path)
    # Synthetic text with characters that normalization or pre-tokenization may treat specially.
    edge_case_text = "It's J̌ ́e\x0bΑΣ \xa0 \x1c a b <|endoftext|>x \x01 'll 12,5\r\n"
    edge_case_text += "IT'S. <|ENDOFTEXT|>. Zoë, aZ?! a.b. 'T#"
    for texts in (
        [None, "", " "],
        [edge_case_text],
        re.split("\n", corpora.generate_text(1, 900)),
        [edge_case_text] * 2,
    ):
        ids, sizes = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts
        ]
        assert (ids.tolist(), sizes.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )
    assert encoder._goes_by_word == name.startswith("word")
