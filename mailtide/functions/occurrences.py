"""Executor-side term extraction for Arrow batches of text.

The term hash is not built into Spark, so text must be converted to Arrow once. It is transferred
unsplit and tokenized here, so each *distinct* token is processed and hashed only once per batch.
This is several times faster than running regular expressions over every occurrence. The extracted
terms are identical to those of :func:`mailtide.functions.text.terms`.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailtide.functions.buffers import get_bytes_and_offsets
from mailtide.functions.murmur import murmur3
from mailtide.functions.text import MIN_TERM_LENGTH, TERM_CHARACTERS, StopWords

_PUNCTUATION = string.punctuation.encode()
_IS_PUNCTUATION = bytes(byte in _PUNCTUATION for byte in range(256))


class TermOccurrences(NamedTuple):
    """Row index and ``vocabulary`` index of every term occurrence, in text order."""

    rows: np.ndarray
    term_ids: np.ndarray
    vocabulary: pa.Array


def find_terms(texts: pa.Array, stop_words: StopWords) -> TermOccurrences:
    # Run only cheap byte operations on the full text; apply Unicode rules to distinct raw tokens.
    raw_tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(_strip_punctuation(texts.fill_null("")))
    )
    encoded = raw_tokens.flatten().dictionary_encode()

    tokens_by_raw_token = pc.utf8_split_whitespace(
        _lower(encoded.dictionary.cast(pa.string()))
    )
    tokens = tokens_by_raw_token.flatten()
    tokens = pc.if_else(_is_stop_word(tokens, stop_words.token), "", tokens)
    candidates_by_token = pc.split_pattern_regex(tokens, f"[^{TERM_CHARACTERS}]+")
    candidates = candidates_by_token.flatten()
    meets_min_length = pc.greater_equal(pc.utf8_length(candidates), MIN_TERM_LENGTH)
    is_term = pc.and_not(meets_min_length, _is_stop_word(candidates, stop_words.term))

    terms = candidates.filter(is_term).dictionary_encode()
    raw_token_ids = (
        _nested_parent_indices(tokens_by_raw_token, candidates_by_token)
        .filter(is_term)
        .to_numpy()
    )
    terms_by_raw_token = pa.ListArray.from_arrays(
        offsets(raw_token_ids, len(tokens_by_raw_token)), terms.indices
    )
    occurrences = terms_by_raw_token.take(encoded.indices)
    row_ids = _nested_parent_indices(raw_tokens, occurrences).to_numpy()
    return TermOccurrences(row_ids, occurrences.flatten().to_numpy(), terms.dictionary)


def hash_to_buckets(terms: pa.Array, n_buckets: int) -> np.ndarray:
    return (np.abs(murmur3(terms).astype(np.int64)) % n_buckets).astype(np.int32)


def offsets(parent_indices: np.ndarray, n_lists: int) -> np.ndarray:
    """Convert sorted parent list indices to Arrow list offsets."""
    return np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)


def _nested_parent_indices(outer: pa.ListArray, inner: pa.ListArray) -> pa.Array:
    """Return the ``outer`` list index of each flattened element of ``inner``.

    ``inner`` must contain one list per flattened element of ``outer``.
    """
    return pc.list_parent_indices(outer).take(pc.list_parent_indices(inner))


def _strip_punctuation(texts: pa.Array) -> pa.Array:
    """Remove ASCII punctuation bytes. Safe because multibyte UTF-8 never contains ASCII bytes."""
    data_buffer, starts = get_bytes_and_offsets(texts)
    data = data_buffer.to_pybytes()
    deleted_positions = np.flatnonzero(
        np.frombuffer(data.translate(_IS_PUNCTUATION), bool)
    )
    buffers = starts - np.searchsorted(deleted_positions, starts), data.translate(
        None, _PUNCTUATION
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _lower(words: pa.Array) -> pa.Array:
    """Lowercase with full Unicode rules; Arrow mishandles final sigma and dotted capital I."""
    needs_fallback = pc.match_substring_regex(words, "[Σİ]")
    replacements = pa.array(
        [word.lower() for word in words.filter(needs_fallback).to_pylist()], words.type
    )
    return pc.replace_with_mask(pc.utf8_lower(words), needs_fallback, replacements)


def _is_stop_word(words: pa.Array, stop_list: Sequence[str]) -> pa.Array:
    return pc.is_in(words, pa.array(stop_list, words.type))
