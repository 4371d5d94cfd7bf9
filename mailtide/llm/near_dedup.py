"""Cluster near-duplicates using a multi-index Hamming join on b-bit MinHash signatures.

A signature keeps 12 bits of each of 160 min-hashes (Li and König 2010), five symbols per chunk.
By the pigeonhole principle, two signatures that differ in fewer than 64 symbols have at most one
mismatch in one of their 32 chunks (Norouzi et al. 2012). Each chunk is indexed five times, masking
each symbol in turn, so every such pair shares a key. Pairs within that distance are then verified
against their full shingle sets. The probability of exceeding the distance (a false negative) is two
in 100,000 at a similarity of exactly 0.75, and five in a billion at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, lit, posexplode

from mailtide.llm import arrays
from mailtide.llm.corpus import BLOCK_BYTES, DocumentBlocks, documents, slice_texts
from mailtide.llm.exchange import MESSAGE_SCHEMA, HashExchange, HashQuery
from mailtide.llm.linking import find_similar_components, with_component_id
from mailtide.llm.words import Words
from mailtide.sources.scratch import ScratchDir

SYMBOL_BITS = 12
CHUNK_SYMBOLS = 5
N_CHUNKS = 32
N_HASHES = N_CHUNKS * CHUNK_SYMBOLS
MAX_DISTANCE = 2 * N_CHUNKS - 1
MIN_AGREEMENT = N_HASHES - MAX_DISTANCE

_SHIFTS = [position * SYMBOL_BITS for position in range(CHUNK_SYMBOLS)]
_SYMBOL_MASKS = [(2**SYMBOL_BITS - 1) << shift for shift in _SHIFTS]
_PERMUTATIONS = arrays.mix64(np.arange(1, N_HASHES + 1)) | np.uint64(1)
_HASHING_BYTES = 128 << 10
_LINKS_PER_BATCH = 10_000
_TILE_COLUMNS = ("tile", "component_id", "is_row", "is_column")
_COMPONENT_RANGE_FIELDS = {"lowest": ("i8", np.minimum), "highest": ("i8", np.maximum)}
_PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, centrality bigint, "
    "sketch array<bigint>, content string"
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether that is the document's own id). Words are split on ASCII whitespace, with A-Z
    lowercased; shingles are compared by 64-bit hashes.

    A text with fewer than ``shingle_words`` words is one shingle. Null texts and texts without
    words match nothing. Rows with the same ``doc_id`` each get a result and share the matches of
    all their texts. Rows with a null id are dropped, other columns are ignored, and empty input
    returns no rows.
    """
    if not 75 <= min_percent <= 100:
        raise ValueError(
            "the signatures are made for similarities from 75 to 100 percent"
        )
    scratch = ScratchDir(docs.sparkSession)
    blocks = DocumentBlocks.of_texts(documents(docs), block_bytes)
    shared = HashExchange.for_repeats(-(-blocks.count // 4))
    requests = blocks.map(
        partial(_query_shared_minhashes, shared, shingle_words), MESSAGE_SCHEMA
    )
    build_profiles = partial(_build_profiles, shared, shingle_words)
    profiles = scratch.store(
        blocks.receive(shared.answer(requests), build_profiles, _PROFILE_SCHEMA)
    )

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", desc("centrality")
        )
        members = sorted_tiles.select(*_TILE_COLUMNS, "sketch", "content")
        find_edges = partial(_links, shingle_words, min_percent)
        return members.mapInArrow(find_edges, "doc_id bigint, other bigint")

    candidates = profiles.filter(f"centrality >= {MIN_AGREEMENT}")
    prefilter = partial(_find_cross_component_candidates, shingle_words, block_bytes)
    components = find_similar_components(
        candidates,
        probe_keys,
        compare_tiles,
        scratch,
        whole_tiles=True,
        screen=prefilter,
    )
    clustered = with_component_id(
        profiles.selectExpr("doc_id", "size as n_shingles"), components
    )
    return clustered.withColumn("kept", col("doc_id") == col("component_id"))


def probe_keys(signatures: DataFrame) -> DataFrame:
    """Emit a row with a blocking ``key`` for each ``sketch`` chunk and masked symbol position."""
    masks = explode(array(*(lit(mask).cast("bigint") for mask in _SYMBOL_MASKS)))
    chunks = signatures.select("*", posexplode("sketch").alias("chunk_no", "chunk"))
    return chunks.withColumn("blank", masks).selectExpr(
        *signatures.columns, "xxhash64(chunk_no, chunk | blank) as key"
    )


def _links(
    width: int, min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield edges from merged components to the smallest id among them."""

    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            chunks = batch["sketch"].flatten().to_numpy()[:, np.newaxis]
            symbols = (
                (chunks >> _SHIFTS & _SYMBOL_MASKS[0])
                .astype(np.uint16)
                .reshape(-1, N_HASHES)
            )
            tile_columns = (batch[name].to_pylist() for name in _TILE_COLUMNS)
            yield from zip(
                *tile_columns, symbols, _shingle_sets(batch["content"], width)
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_members(), itemgetter(0)):
            _, *columns, shingle_sets = zip(*tile)
            merged_ids = _merge_similar_components(
                *map(np.array, columns), shingle_sets, min_percent
            )
            yield from {
                edge
                for edge in zip(columns[0], merged_ids.tolist())
                if edge[0] != edge[1]
            }

    edges = iter_edges()
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*edge_batch))), ["doc_id", "other"])


def _merge_similar_components(
    classes: np.ndarray,
    is_row: np.ndarray,
    is_column: np.ndarray,
    symbols: np.ndarray,
    shingle_sets: Sequence[np.ndarray],
    min_percent: int,
) -> np.ndarray:
    """Merge components whose row-column pairs pass the Hamming filter and then the Jaccard test."""
    sizes = np.array(list(map(len, shingle_sets)))
    shingles = arrays.HashGroups(np.concatenate(shingle_sets))
    shingle_ids = shingles.spread(np.arange(len(shingles.hashes)))
    offsets = arrays.sizes_to_offsets(sizes)
    last_seen_row = np.full(len(shingles.hashes), -1)
    for row in np.flatnonzero(is_row).tolist():
        is_column[row] = False
        candidates = np.flatnonzero(is_column & (classes != classes[row]))
        candidates = candidates[
            (symbols[candidates] != symbols[row]).sum(axis=1) <= MAX_DISTANCE
        ]
        if not len(candidates):
            continue
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingle_ids[
                    arrays.concat_ranges(offsets[candidates], sizes[candidates])
                ]
            ]
            == row
        )
        overlap = np.add.reduceat(
            is_shared, arrays.sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_similar = 100 * overlap >= min_percent * (
            sizes[row] + sizes[candidates] - overlap
        )
        matched_components = classes[np.append(candidates[is_similar], row)]
        classes[np.isin(classes, matched_components)] = matched_components.min()
    return classes


def _shingles(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened shingle hashes and per-text offsets for each batch of texts."""
    for batch_slice in slice_texts(texts, _HASHING_BYTES):
        words = Words(texts[batch_slice], lower=True)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = arrays.window_hashes(words.hashes, width)
        for text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < width)
        ).tolist():
            word_hashes = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            hashes[words.offsets[text_idx]] = xxhash.xxh3_64_intdigest(word_hashes)
        yield hashes[
            arrays.concat_ranges(words.offsets[:-1], counts)
        ], arrays.sizes_to_offsets(counts)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for hashes, offsets in _shingles(texts, width):
        for start, stop in pairwise(offsets.tolist()):
            sorted_hashes = np.sort(hashes[start:stop])
            yield sorted_hashes[arrays.run_start_mask(sorted_hashes)]


def _compute_minhashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the texts with shingles, and a row of bit-mixed min-hashes for each one."""
    nonempty_masks, minhashes = [], []
    for hashes, offsets in _shingles(texts, width):
        nonempty_masks.append(np.diff(offsets) > 0)
        starts = offsets[:-1][nonempty_masks[-1]]
        batch_minhashes = [
            np.minimum.reduceat(hashes * factor, starts) for factor in _PERMUTATIONS
        ]
        minhashes.append(np.array(batch_minhashes).T)
    return np.concatenate(nonempty_masks), arrays.mix64(np.concatenate(minhashes))


def _query_shared_minhashes(
    shared: HashExchange, width: int, block: int, rows: pa.Table
) -> pa.Table:
    return shared.ask(
        block,
        arrays.HashGroups(_compute_minhashes(rows["text"], width)[1].ravel()).hashes,
    )


def _build_profiles(
    shared: HashExchange, width: int, _: int, rows: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Build a profile per text, where centrality counts the min-hashes shared with any other text.

    A text with low centrality is too distant from all others and is excluded from the join. This
    keeps the many documents that share only a common line or passage from forming one group.
    """
    has_shingles, minhashes = _compute_minhashes(rows["text"], width)
    groups = arrays.HashGroups(minhashes.ravel())
    is_shared = groups.spread(shared.replies(inbox) | (groups.sizes > 1))
    centrality = np.zeros(rows.num_rows, np.int64)
    centrality[has_shingles] = is_shared.reshape(-1, N_HASHES).sum(axis=1)
    is_candidate = centrality >= MIN_AGREEMENT
    symbols = (minhashes[is_candidate[has_shingles]] >> (64 - SYMBOL_BITS)).astype(
        np.int64
    )
    signatures = (symbols.reshape(-1, CHUNK_SYMBOLS) << _SHIFTS).sum(axis=1)
    shingle_sets = list(_shingle_sets(rows["text"], width))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "centrality": centrality,
            "sketch": arrays.to_list_array(
                signatures, arrays.sizes_to_offsets(is_candidate * N_CHUNKS)
            ),
            "content": pc.if_else(is_candidate, rows["text"], None),
        }
    )


def _find_cross_component_candidates(
    width: int, block_bytes: int, profiles: DataFrame
) -> DataFrame:
    """Return the ids of documents that share enough min-hashes with other components.

    Documents that share a long passage and each have a near-duplicate all have high centrality and
    collide on the passage's keys. Once merged with their duplicates, only the passage is shared
    across components, so this filter avoids comparing them with one another.
    """
    texts = profiles.selectExpr("doc_id", "content as text", "component_id")
    blocks = DocumentBlocks.of_texts(texts, block_bytes)
    exchange = HashExchange(
        HashQuery(_spans_multiple_components, fields=_COMPONENT_RANGE_FIELDS),
        -(-blocks.count // 4),
    )

    def build_requests(block: int, rows: pa.Table) -> pa.Table:
        groups = arrays.HashGroups(_compute_minhashes(rows["text"], width)[1].ravel())
        component_ids = np.repeat(rows["component_id"].to_numpy(), N_HASHES)
        bounds = {
            name: groups.reduce(reducer, component_ids)
            for name, (_, reducer) in _COMPONENT_RANGE_FIELDS.items()
        }
        return exchange.ask(block, groups.hashes, **bounds)

    def select_candidates(_: int, rows: pa.Table, inbox: pa.Table) -> pa.Table:
        groups = arrays.HashGroups(_compute_minhashes(rows["text"], width)[1].ravel())
        agreement = (
            groups.spread(exchange.replies(inbox)).reshape(-1, N_HASHES).sum(axis=1)
        )
        return rows.select(["doc_id"]).filter(agreement >= MIN_AGREEMENT)

    responses = exchange.answer(blocks.map(build_requests, MESSAGE_SCHEMA))
    return blocks.receive(responses, select_candidates, "doc_id bigint")


def _spans_multiple_components(
    records: np.ndarray, groups: arrays.HashGroups
) -> np.ndarray:
    min_component_ids = groups.reduce(np.minimum, records["lowest"])
    return groups.spread(
        min_component_ids < groups.reduce(np.maximum, records["highest"])
    )
