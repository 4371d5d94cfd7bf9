"""Brute-force reference implementations of the corpus operators. Documents are (id, text) pairs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

NON_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def drop_null_ids(docs):
    return [(doc_id, text or "") for doc_id, text in docs if doc_id is not None]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def repeated_bytes(docs, window):
    """Remove all repeated byte windows, returning (doc_id, n_bytes, removed spans, kept bytes)."""
    encoded = [(doc_id, text.encode()) for doc_id, text in drop_null_ids(docs)]
    window_counts = Counter(
        data[pos : pos + window]
        for _, data in encoded
        for pos in range(len(data) - window + 1)
    )
    result = []
    for doc_id, data in encoded:
        removed = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if window_counts[data[pos : pos + window]] > 1:
                removed[pos : pos + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removed)]
        kept_bytes = bytes(
            value for value, is_removed in zip(data, removed) if not is_removed
        )
        result.append((doc_id, len(data), spans, kept_bytes))
    return sorted(result)


def repeated_windows(docs, window):
    """Remove n-grams seen under a lower id, returning (doc_id, n_words, n_removed, kept text)."""
    seen_ngrams, result = set(), []
    for doc_id, rows in groupby(sorted(drop_null_ids(docs)), key=lambda row: row[0]):
        doc_ngrams = set()
        for _, text in rows:
            words, removed = NON_SPACE.findall(text), set()
            for pos in range(len(words) - window + 1):
                doc_ngrams.add(ngram := tuple(words[pos : pos + window]))
                if ngram in seen_ngrams:
                    removed.update(range(pos, pos + window))
            kept_text = " ".join(
                word for pos, word in enumerate(words) if pos not in removed
            )
            result.append((doc_id, len(words), len(removed), kept_text))
        seen_ngrams |= doc_ngrams
    return sorted(result)


def repeated_spans(docs, window):
    """Return shared spans as (doc_id, text, start, n_words, window), doubling until none remain."""
    tokenized = [
        (doc_id, NON_SPACE.findall(text)) for doc_id, text in drop_null_ids(docs)
    ]
    hashes_by_doc = [
        [
            hash(tuple(words[pos : pos + window]))
            for pos in range(len(words) - window + 1)
        ]
        for _, words in tokenized
    ]
    doc_freq = Counter(
        key
        for _, key in {
            (i, h) for (i, _), hashes in zip(tokenized, hashes_by_doc) for h in hashes
        }
    )
    result = []
    for (doc_id, words), hashes in zip(tokenized, hashes_by_doc):
        for run in re.finditer(b"\1+", bytes(doc_freq[key] > 1 for key in hashes)):
            span = words[run.start() : run.end() + window - 1]
            result.append((doc_id, " ".join(span), run.start(), len(span), window))
    return result and sorted(result + repeated_spans(docs, 2 * window))


def contamination(docs, items, window):
    """Match benchmark n-grams, returning (doc_id, n_words, matched word positions, item ids)."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = ALPHANUMERIC.findall(ascii_lower(text))
        for pos in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[tuple(words[pos : pos + window])].add(item_id)
    sizes = {len(ngram) for ngram in items_by_ngram}
    result = []
    for doc_id, text in set(drop_null_ids(docs)):
        words = ALPHANUMERIC.findall(ascii_lower(text))
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for pos in range(len(words) - size + 1):
                if (ngram := tuple(words[pos : pos + size])) in items_by_ngram:
                    hit_positions.update(range(pos, pos + size))
                    item_ids |= items_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return sorted(result)


def make_shingles(text, width=5):
    words = NON_SPACE.findall(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similarity_components(shingle_sets, threshold_pct):
    """Cluster (id, set) pairs by Jaccard similarity and map each id to its component's lowest id."""
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}
