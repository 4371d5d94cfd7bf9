import random
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from mailtide.functions import text, vectors
from mailtide.functions.features import FeatureSettings, hashed_features, term_counts
from mailtide.functions.labels import encode_label
from mailtide.functions.murmur import murmur3
from tests import brute_force

STOP_WORDS = text.StopWords(("the", "me", "did", "don't", "it’s"), ("the", "also"))
SETTINGS = FeatureSettings(STOP_WORDS)


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return df.select(function(col("value"))).toArrow().column(0).combine_chunks()


@pytest.fixture(scope="module")
def awkward_texts():
    """Return synthetic edge-case texts, plus each Unicode 3.2 character below U+3100 in a word."""
    fragments = [
        "the",
        "THE",
        "Did",
        "also",
        "It’s",
        "x",
        "e-mail",
        "ΟΔΟΣ",
        "İ",
        "é",
        "𝐨",
        "🎁",
    ]
    fragments += [
        " ",
        " ",
        " ",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "​",
        "　",
        "\0",
        "“",
        "_",
        "½",
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    characters = (chr(code) for code in range(0x3100))
    assigned_chars = [
        c for c in characters if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]
    chunks = (
        assigned_chars[start : start + 40]
        for start in range(0, len(assigned_chars), 40)
    )
    return [
        *random_texts,
        *(" ".join(f"ab{c}cd" for c in chunk) for chunk in chunks),
        "long" * 50_000,
        "",
    ]


@pytest.mark.parametrize(
    ("message", "tokens", "terms"),
    [
        ("Free money!!! WIN the cash", "Free money WIN cash", "free money win cash"),
        ("free offer, free", "free offer free", "free offer free"),
        ("Don't e-mail me $1,000", "Dont email 1000", "dont email 1000"),
        ("  x\ty\nzz ", "x y zz", "zz"),
        ("Café “the” also “did” did", "Café “the” also “did”", "café did"),
        ("!!!", "", ""),
    ],
)
def test_token_cleaning_and_term_extraction(spark, message, tokens, terms):
    def extract_tokens_and_terms(value):
        return array(
            text.clean_tokens(value, STOP_WORDS), text.terms(value, STOP_WORDS)
        )

    assert apply_column_function(
        spark, extract_tokens_and_terms, [message]
    ).to_pylist() == [[tokens.split(), terms.split()]]


def test_built_in_terms_match_brute_force(spark, awkward_texts):
    actual = apply_column_function(
        spark, lambda value: text.terms(value, STOP_WORDS), awkward_texts
    ).to_pylist()
    assert actual == [brute_force.terms(value, STOP_WORDS) for value in awkward_texts]


def test_term_counts_match_brute_force(spark, awkward_texts):
    actual = apply_column_function(
        spark, lambda value: term_counts(value, SETTINGS), awkward_texts
    ).to_pylist()
    for value, counts in zip(awkward_texts, actual, strict=True):
        terms = brute_force.terms(value, STOP_WORDS)
        assert sorted(tuple(entry.values()) for entry in counts) == sorted(
            (
                term,
                abs(brute_force.murmur3(term)) % 4096,
                n,
                n / len(terms),
                terms.index(term),
            )
            for term, n in Counter(terms).items()
        )


def test_features_match_brute_force(spark, awkward_texts):
    actual = apply_column_function(
        spark, lambda value: hashed_features(value, SETTINGS), awkward_texts
    )
    expected = brute_force.features(awkward_texts, STOP_WORDS)
    assert np.array_equal(vectors.VectorBatch.from_arrow(actual).dense(4096), expected)


def test_vector_packing_is_lossless(spark, awkward_texts):
    def build_vector_representations(value):
        vector = hashed_features(value, SETTINGS)
        return struct(
            vector,
            vectors.pack_vector(vector),
            vectors.unpack_vector(vectors.pack_vector(vector)),
        )

    original, packed, restored = apply_column_function(
        spark, build_vector_representations, awkward_texts
    ).flatten()
    assert restored.to_pylist() == original.to_pylist()
    for row_slice in (slice(7, 90), slice(0, 0)):
        unpacked_slice = vectors.VectorBatch.from_arrow(packed[row_slice]).to_arrow()
        assert unpacked_slice.to_pylist() == original[row_slice].to_pylist()


def test_texts_without_terms_are_zero_vectors(spark):
    def compute_vector_stats(value):
        vector = hashed_features(value, SETTINGS)
        return array(vectors.vector_argmax(vector), vectors.squared_length(vector))

    assert (
        apply_column_function(
            spark, compute_vector_stats, [None, "", "the a"]
        ).to_pylist()
        == [[None, 0.0]] * 3
    )


def test_term_counts_are_summed_on_hash_collision(spark):
    single_bucket_settings = FeatureSettings(n_buckets=1, normalise=False)
    actual = apply_column_function(
        spark,
        lambda value: hashed_features(value, single_bucket_settings),
        ["the aa bb aa"],
    )
    assert actual.to_pylist() == [{"indices": [0], "values": [4.0]}]


def test_hash_matches_published_test_vectors():
    strings = pa.array(["", "foo", "The quick brown fox jumps over the lazy dog"])
    assert murmur3(strings).tolist() == [0, -156908512, 0x2E4FF723]


@settings(database=None, deadline=None)
@given(st.lists(st.text() | st.text(min_size=60)), st.integers(0, 2))
def test_hash_matches_brute_force(strings, offset):
    sliced = pa.array(strings, pa.string())[offset:]
    assert murmur3(sliced).tolist() == [
        brute_force.murmur3(s) for s in strings[offset:]
    ]


def test_settings_round_trip_through_json():
    assert FeatureSettings.from_json(SETTINGS.to_json()) == SETTINGS


def test_only_exact_labels_are_encoded(spark):
    other_labels = ["Spam", "ham ", "1", "", None]
    assert apply_column_function(
        spark, encode_label, ["spam", "ham", *other_labels]
    ).to_pylist() == ["1", "0", *other_labels]
