"""Remove all long duplicate byte strings, using merged Burrows-Wheeler transforms (BWTs).

A single merge over the whole corpus would shuffle every suffix in every pass. Instead, Spark first
co-locates the text segments that could match, and each task merges only its own shards:

1. *Anchors* are short substrings selected by winnowing, so equal windows contain equal anchors. A
   window with an anchor that is unique in the corpus cannot repeat; no other window is pruned.
2. All occurrences of an anchor share a *route*, a partition key derived from one document that
   contains it. A copied passage is thus shuffled as one segment, and equal windows are co-located.
3. Each task builds a BWT for each shard of its segments and merges them (:mod:`mailtide.llm.bwt`).
   Intervals of suffixes that share a full window as a prefix are the repeats.
4. A *hot* anchor is salted across many routes, so no task gets every copy of a frequent passage.
   Each of those merges emits one digest per interval, and the intervals are joined on the digest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, struct, when, xxhash64

from mailtide.llm import arrays, bwt
from mailtide.llm.arrays import HashGroups
from mailtide.llm.corpus import BLOCK_BYTES, DocumentBlocks, by_number, documents
from mailtide.llm.exchange import MESSAGE_SCHEMA, HashExchange, HashQuery
from mailtide.llm.words import uint64_windows, text_bytes

_SEGMENT_SCHEMA = "route bigint, block int, start bigint, content binary"
_REPEAT_SCHEMA = "block int, start bigint, stop bigint, digest binary, copies bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
_ANCHOR_FIELDS = {"route": ("u4", np.minimum), "count": ("u1", np.add)}
# Route 0 marks a unique anchor. Routes with this bit set belong to hot anchors.
_HOT_KEY_FLAG = 1 << 31
# Long documents start a new route, and long segments are split, after this many bytes.
_STRETCH_BYTES = 16 << 10
_MERGE_BYTES = 128 << 10
_WINNOW_BYTES = 32 << 10


def remove_repeated_bytes(
    docs: DataFrame,
    window_bytes: int = 200,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    crowd: int = 64,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop each UTF-8 byte inside a window of ``window_bytes`` that also occurs at another position.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, half-open), ``kept`` (the
    remaining bytes), and a struct ``carried`` of the passthrough columns named in ``carry``. All
    occurrences are removed, including overlapping ones and those in the same document. Matches never
    cross document boundaries. With ``whole_characters``, partially covered characters are removed
    too, so that ``kept`` is valid UTF-8. Anchors with more than ``crowd`` occurrences are salted
    across tasks, which does not affect the result.

    Nothing is removed from null, empty or too-short texts. Rows with the same ``doc_id`` are
    separate documents, so a repeated row counts as a duplicate. Rows with a null id are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    if window_bytes < 8 or not 1 <= crowd < 255:
        raise ValueError("window_bytes must be at least 8, and crowd from 1 to 254")
    input_docs = documents(docs, *([struct(*carry).alias("carried")] if carry else []))
    blocks = DocumentBlocks.of_texts(input_docs, block_bytes)
    choose_routes = partial(_choose_routes, crowd)
    route_query = HashQuery(
        choose_routes, fields=_ANCHOR_FIELDS, reply="u4", final=_HOT_KEY_FLAG
    )
    route_exchange = HashExchange(route_query, -(-blocks.count // 4))

    requests = blocks.map(
        partial(_query_routes, route_exchange, window_bytes), MESSAGE_SCHEMA
    )
    extract_segments = partial(
        _extract_candidate_segments, route_exchange, window_bytes
    )
    segments = blocks.receive(
        route_exchange.answer(requests), extract_segments, _SEGMENT_SCHEMA
    )

    def find_repeats(bucket):
        return pa.concat_tables(_find_repeats(window_bytes, bucket))

    bucketed = segments.selectExpr("*", f"int(route % {blocks.count}) as bundle")
    buckets = by_number(bucketed, "bundle", blocks.count)
    repeats = _join_split_intervals(buckets.applyInArrow(find_repeats, _REPEAT_SCHEMA))
    passthrough_ddl = (
        f", {input_docs.select('carried').schema.toDDL()}" if carry else ""
    )
    return blocks.receive(
        repeats, partial(_remove, whole_characters), _RESULT_SCHEMA + passthrough_ddl
    )


class _Anchors:
    """A block's winnowed anchors: each *span* selects the minimum hash among its first positions.

    ``places`` holds the anchor positions, and ``runs`` the offsets of the runs of consecutive spans
    that selected each anchor.
    """

    def __init__(self, content: bytes, window: int):
        anchor_bytes = max(8, window // 24 * 8)
        n_candidates = min(anchor_bytes, window - anchor_bytes + 1)
        self.span = anchor_bytes + n_candidates - 1
        byte_ngrams = uint64_windows(content)
        n_spans = max(len(content) - self.span + 1, 0)
        minimizers = np.empty(n_spans, np.uint32)
        for start in range(0, n_spans, _WINNOW_BYTES):
            stop = min(start + _WINNOW_BYTES, n_spans)
            min_keys = (
                byte_ngrams[start : stop + n_candidates - 1] * arrays.GOLDEN_RATIO_64
            )
            min_keys &= np.uint64(0xFFFFFFFF00000000)
            min_keys |= np.arange(start, start + len(min_keys), dtype=np.uint64)
            width = 1
            while width < n_candidates:
                step = min(width, n_candidates - width)
                min_keys = np.minimum(min_keys[:-step], min_keys[step:])
                width = width + step
            minimizers[start:stop] = min_keys
        run_starts = np.flatnonzero(arrays.run_start_mask(minimizers))
        self.places = minimizers[run_starts].astype(np.int64)
        self.runs = np.append(run_starts, n_spans)
        hashes = np.zeros(len(run_starts), np.uint64)
        for offset in range(0, anchor_bytes, 8):
            hashes = arrays.combine_hashes(hashes, byte_ngrams[self.places + offset])
        self.groups = HashGroups(hashes)


def _query_routes(
    routes: HashExchange, window: int, block: int, rows: pa.Table
) -> pa.Table:
    content, offsets = text_bytes(rows["text"])
    anchors = _Anchors(content, window)
    doc_indices = np.searchsorted(offsets, anchors.places, "right") - 1
    chunk_indices = (anchors.places - offsets[doc_indices]) // _STRETCH_BYTES
    candidate_routes = np.maximum(
        arrays.combine_hashes(
            arrays.mix64(rows["doc_id"].to_numpy())[doc_indices], chunk_indices
        )
        >> 33,
        1,
    )
    groups = anchors.groups
    min_routes = groups.reduce(np.minimum, candidate_routes)
    counts = np.minimum(groups.sizes, 255)
    return routes.ask(block, groups.hashes, route=min_routes, count=counts)


def _choose_routes(crowd: int, records: np.ndarray, groups: HashGroups) -> np.ndarray:
    """Pick each anchor's minimum candidate route. Hot anchors get a salt per ``crowd`` occurrences."""
    counts = records["count"].astype(np.int64)
    totals = groups.reduce(np.add, counts)
    routes = groups.spread(groups.reduce(np.minimum, records["route"]) * (totals > 1))
    hot_starts = groups.starts[totals > crowd]
    hot_sizes = groups.sizes[totals > crowd]
    hot_indices = groups.order[arrays.concat_ranges(hot_starts, hot_sizes)]
    salts = records["route"][hot_indices] % np.repeat(
        -(-totals[totals > crowd] // crowd), hot_sizes
    )
    routes[hot_indices] = (
        arrays.combine_hashes(arrays.mix64(routes[hot_indices]), salts) >> 33
        | _HOT_KEY_FLAG
    )
    return routes


def _extract_candidate_segments(
    routes: HashExchange, window: int, block: int, rows: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Extract the text covered by each run of candidate windows that share a route."""
    content, offsets = text_bytes(rows["text"])
    anchors = _Anchors(content, window)
    anchor_routes = anchors.groups.spread(routes.replies(inbox))
    window_routes = np.repeat(anchor_routes, np.diff(anchors.runs))
    # Prune windows that contain a span with a unique anchor or extend past the end of their text.
    unique_anchors = np.flatnonzero(anchor_routes == 0)
    prune_starts = np.append(
        anchors.runs[unique_anchors] - (window - anchors.span), offsets[1:] - window + 1
    )
    prune_stops = np.append(anchors.runs[unique_anchors + 1], offsets[1:])
    window_routes[
        arrays.interval_mask(prune_starts, prune_stops, len(window_routes))
    ] = 0

    # Windows with hot anchors can use any route, so keep consecutive ones in a single run.
    run_starts = np.flatnonzero(
        arrays.run_start_mask(np.minimum(window_routes, _HOT_KEY_FLAG))
    )
    run_routes = np.minimum.reduceat(window_routes, run_starts)
    n_windows = np.diff(run_starts, append=len(window_routes)) * (run_routes > 0)
    run_indices, offsets_in_run, n_windows = arrays.cut(n_windows, _STRETCH_BYTES)
    starts = run_starts[run_indices] + offsets_in_run
    bounds = zip(starts.tolist(), (starts + n_windows + window - 1).tolist())
    return pa.table(
        {
            "route": run_routes[run_indices],
            "block": np.full(len(run_indices), block),
            "start": starts,
            "content": pa.array(
                [content[start:stop] for start, stop in bounds], pa.binary()
            ),
        }
    )


def _find_repeats(window: int, segments: pa.Table) -> Iterator[pa.Table]:
    """Find repeats by merging BWTs a few routes at a time.

    Identical segments are deduplicated first and weighted by their count.
    """
    segments = segments.sort_by("route")
    encoded = segments["content"].combine_chunks().dictionary_encode()
    dictionary_indices = encoded.indices.to_numpy()
    counts = np.bincount(dictionary_indices)
    occurrences = segments.drop_columns("content").take(
        np.argsort(dictionary_indices, kind="stable")
    )
    first_rows = arrays.sizes_to_offsets(counts)[:-1]
    routes = occurrences["route"].to_numpy()[first_rows]
    blocks = occurrences["block"].to_numpy()
    starts = occurrences["start"].to_numpy()
    content, offsets = text_bytes(encoded.dictionary)

    def build_repeats(
        row_indices, string_ids, positions, sizes, digests, n_copies
    ) -> pa.Table:
        repeat_starts = starts[row_indices] + positions - offsets[string_ids]
        columns = [
            blocks[row_indices],
            repeat_starts,
            repeat_starts + sizes,
            pa.array(digests, pa.binary()),
            n_copies,
        ]
        return pa.table(columns, ["block", "start", "stop", "digest", "copies"])

    boundaries = np.append(
        np.flatnonzero(arrays.run_start_mask(routes) | (routes >= _HOT_KEY_FLAG)),
        len(routes),
    )
    for batch in arrays.slice_by_weight(np.diff(offsets[boundaries]), _MERGE_BYTES):
        first = boundaries[batch.start]
        stop = boundaries[batch.stop]
        base = offsets[first]
        local_offsets = offsets[first : stop + 1] - offsets[first]
        suffixes, intervals = bwt.prefix_intervals(
            content[base : offsets[stop]], local_offsets, window
        )
        byte_to_string = arrays.parent_indices(np.diff(local_offsets)) + first
        interval_counts = np.add.reduceat(counts[byte_to_string[suffixes]], intervals)
        is_repeated = np.zeros(local_offsets[-1], bool)
        is_repeated[suffixes] = np.repeat(
            interval_counts > 1, np.diff(intervals, append=len(suffixes))
        )

        run_starts, run_ends = arrays.find_true_runs(is_repeated)
        string_ids = byte_to_string[run_starts]
        run_indices, row_indices = arrays.parent_indices(
            counts[string_ids]
        ), arrays.concat_ranges(first_rows[string_ids], counts[string_ids])
        sizes, min_copies = (run_ends - run_starts + window - 1)[run_indices], np.full(
            len(run_indices), 2
        )
        yield build_repeats(
            row_indices,
            string_ids[run_indices],
            run_starts[run_indices] + base,
            sizes,
            [None] * len(run_indices),
            min_copies,
        )

        is_hot = routes[byte_to_string[suffixes[intervals]]] >= _HOT_KEY_FLAG
        string_ids, positions = (
            byte_to_string[suffixes[intervals[is_hot]]],
            suffixes[intervals[is_hot]] + base,
        )
        digests = [
            xxhash.xxh3_128_digest(content[pos : pos + window])
            for pos in positions.tolist()
        ]
        yield build_repeats(
            first_rows[string_ids],
            string_ids,
            positions,
            window,
            digests,
            interval_counts[is_hot],
        )


def _join_split_intervals(candidates: DataFrame) -> DataFrame:
    """Keep repeats confirmed within one merge, plus locally unique windows seen in another merge."""
    is_confirmed = col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", when(is_confirmed, xxhash64("block", "start"))
    )
    with_counts = candidates.withColumn("merges", count("*").over(digest_window))
    is_cross_merge_repeat = (col("copies") == 1) & (col("merges") > 1)
    return with_counts.filter(is_confirmed | is_cross_merge_repeat).select(
        "block", "start", "stop"
    )


def _remove(
    whole_characters: bool, _: int, rows: pa.Table, repeats: pa.Table
) -> pa.Table:
    content, offsets = text_bytes(rows["text"])
    values = np.frombuffer(content + b" ", np.uint8)
    starts = repeats["start"].to_numpy()
    stops = repeats["stop"].to_numpy()
    if whole_characters:
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        for _ in range(3):
            starts = starts - (
                (values[starts] >> 6 == 2) & (starts > offsets[doc_indices])
            )
            stops = stops + (
                (values[stops] >> 6 == 2) & (stops < offsets[doc_indices + 1])
            )
    is_removed = arrays.interval_mask(starts, stops, len(values))
    starts, stops = arrays.find_true_runs(is_removed)
    crossed_boundaries = np.unique(
        offsets[is_removed[offsets] & is_removed[offsets - 1]]
    )
    starts = np.union1d(starts, crossed_boundaries)
    stops = np.union1d(stops, crossed_boundaries)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    kept_offsets = offsets - arrays.sizes_to_offsets(stops - starts)[span_offsets]
    result = {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": arrays.to_list_array(spans, span_offsets),
        "kept": arrays.to_binary_array(values[~is_removed], kept_offsets),
    }
    if "carried" in rows.column_names:
        result["carried"] = rows["carried"]
    return pa.table(result)
