"""Fingerprint documents with spot signatures (Theobald et al. 2008), using only Spark built-ins.

Stop words indicate running prose rather than menus and lists. Each stop word followed by a content
word *anchors* a signature made of that stop word and the next few content words. Signature sets are
compared by Jaccard similarity. Set sizes bound the similarity, so only sets in the same or adjacent
length partitions are ever intersected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    dense_rank,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    lower,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from mailtide.functions.literals import array_literal
from mailtide.llm.corpus import documents
from mailtide.llm.linking import find_similar_components, with_component_id
from mailtide.operators.frames import aggregate, spread
from mailtide.sources.scratch import ScratchDir

# Stop words: articles, auxiliaries and common function words in English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an and are as be by for from has have in is it of on that the this to was were with
    das dem den der des die ein eine für im ist mit nicht und von zu
    au dans de du en est et la le les pour que un une
    al con del el es las los para por se una y
    """.split())
_RANGES_PER_PARTITION = 32


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain_length: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted, distinct hashes of a text's spot signatures.

    Words are lowercased runs of letters, marks and digits. A signature is an anchor followed by
    ``chain_length`` content words, taking every ``distance``-th one, and is truncated at the end of
    the text. If no anchor precedes a content word, the n-gram at every word is used instead. Null
    text or text without words returns an empty set.
    """
    if min(chain_length, distance) < 1:
        raise ValueError("chain and distance must be positive")

    def build_signatures(words: Column) -> Column:
        def build_anchored_signatures(content_positions: Column) -> Column:
            def hash_signature(pos: Column, index: Column) -> Column:
                chain_indices = (
                    index + (i * distance - 1) for i in range(1, chain_length + 1)
                )
                chain_words = (
                    get(words, get(content_positions, i)) for i in chain_indices
                )
                follows_anchor = (
                    pos > coalesce(get(content_positions, index - 1), lit(-1)) + 1
                )
                return when(follows_anchor, xxhash64(get(words, pos - 1), *chain_words))

            return array_compact(transform(content_positions, hash_signature))

        def hash_ngram(word: Column, pos: Column) -> Column:
            return xxhash64(
                word, *(get(words, pos + i) for i in range(1, chain_length + 1))
            )

        positions_or_null = transform(
            words, lambda word, pos: when(~word.isin(*anchors), pos)
        )
        anchored = _evaluate_once(
            array_compact(positions_or_null), build_anchored_signatures
        )
        ngram_hashes = transform(words, hash_ngram)
        return _evaluate_once(
            anchored,
            lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(ngram_hashes),
        )

    tokens = split(lower(coalesce(text, lit(""))), r"[^a-z\p{L}\p{M}\p{N}]+")
    return sort_array(
        array_distinct(_evaluate_once(array_remove(tokens, ""), build_signatures))
    )


def fingerprint(signatures: Column) -> Column:
    """Format a signature set as a space-separated string of hexadecimal hashes."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def length_partition(size: Column, min_similarity: float) -> Column:
    """Bucket set sizes so that pairs meeting ``min_similarity`` get equal or adjacent partitions."""
    return floor(log(greatest(size, lit(1))) / (1e-9 - math.log(min_similarity)))


def jaccard_similarity(left: Column, right: Column, min_similarity: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their sizes rule out ``min_similarity``.

    Two empty sets are equal, so their similarity is 1.
    """
    sizes = F.size(left), F.size(right)
    jaccard = _evaluate_once(
        F.size(array_intersect(left, right)),
        lambda overlap: coalesce(
            try_divide(overlap, sizes[0] + sizes[1] - overlap), lit(1.0)
        ),
    )
    return when(_passes_length_filter(*sizes, min_similarity), jaccard).otherwise(0.0)


def cluster_by_fingerprint(docs: DataFrame, min_similarity: float = 0.75) -> DataFrame:
    """Cluster documents into connected components of similar fingerprints.

    Returns ``doc_id`` and ``component_id``, the smallest id in the component. The inverted index is
    split by length partition and prefix-filtered to each set's rarest signatures, at least one of
    which any match must share.

    Null texts and texts without words match nothing. Rows with the same ``doc_id`` each get a
    result and share their edges. Rows with a null id are dropped, other columns are ignored, and
    empty input returns no rows.
    """
    scratch = ScratchDir(docs.sparkSession)
    signatures = spot_signatures(col("text")).alias("content")
    profiles = scratch.store(
        spread(documents(docs))
        .select("doc_id", signatures)
        .selectExpr(
            "*",
            "size(content) as size",
            "md5(string(content)) as digest",
            "0 centrality",
        )
    )

    def build_blocking_keys(distinct_docs: DataFrame) -> DataFrame:
        signature_sets = profiles.join(distinct_docs, ["doc_id", "digest"], "left_semi")
        postings = signature_sets.selectExpr(
            *distinct_docs.columns, "explode(content) as signature"
        )
        doc_frequencies = scratch.store(
            aggregate(postings, ["signature"], "count(*) as n")
        )
        rarity_rank = dense_rank().over(
            Window.partitionBy("digest").orderBy("n", "signature")
        )
        ranked = postings.join(doc_frequencies, "signature").withColumn(
            "rarity", rarity_rank
        )
        prefix = ranked.filter(
            f"n > 1 and rarity <= (1 - {min_similarity}d) * size + 1.000001"
        )
        partition = length_partition(col("size"), min_similarity)
        replicated = prefix.withColumn(
            "partition", explode(array(partition, partition + 1))
        )
        return replicated.withColumn("key", xxhash64("signature", "partition"))

    def find_similar_pairs(tiles: DataFrame) -> DataFrame:
        left, right = (
            tiles.filter(side_flag).selectExpr(
                "tile", f"struct(component_id, content) as {alias}"
            )
            for side_flag, alias in (("is_row", "ours"), ("is_column", "theirs"))
        )
        similarity = jaccard_similarity(
            col("ours.content"), col("theirs.content"), min_similarity
        )
        candidates = left.join(right, "tile").filter(
            "ours.component_id != theirs.component_id"
        )
        return candidates.filter(similarity >= min_similarity).select(
            "ours.component_id", "theirs.component_id"
        )

    components = find_similar_components(
        profiles.filter("size > 0"), build_blocking_keys, find_similar_pairs, scratch
    )
    return with_component_id(profiles.select("doc_id"), components)


def edit_sensitivity(docs: DataFrame, min_similarity: float = 0.05) -> DataFrame:
    """Compare each document's fingerprint with those of an edited copy and of the next document.

    The edit replaces the last half of the characters with an equally long prefix of the next
    document in ascending ``doc_id`` order, wrapping around at the end. Returns ``doc_id``, ``text``,
    ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Null text is treated as empty and has an empty fingerprint. Rows with the same ``doc_id`` each
    get a result and are ordered by text. Rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    partitioned = _partition_by_id_range(documents(docs)).withColumn(
        "spots", spot_signatures(col("text"))
    )
    range_window = Window.partitionBy("range").orderBy("is_guest", "doc_id", "text")
    with_next = partitioned.withColumn(
        "next", lead(struct("text", "spots")).over(range_window)
    )
    half_length = "int(length(text) div 2)"
    edited = with_next.filter("not is_guest").withColumn(
        "edited_text",
        expr(
            f"left(text, length(text) - {half_length}) || left(next.text, {half_length})"
        ),
    )
    signatures = col("spots")
    edited_signatures = col("edited_spots")
    return edited.withColumn(
        "edited_spots", spot_signatures(col("edited_text"))
    ).select(
        "doc_id",
        "text",
        "edited_text",
        fingerprint(signatures).alias("fingerprint"),
        fingerprint(edited_signatures).alias("edited_fingerprint"),
        jaccard_similarity(signatures, edited_signatures, min_similarity).alias(
            "near_edited"
        ),
        jaccard_similarity(signatures, col("next.spots"), min_similarity).alias(
            "near_next"
        ),
    )


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Partition by id ``range``, replicating each range's first id into the previous range.

    Replicas are flagged with ``is_guest``. Range boundaries are randomly sampled ids, with roughly
    the same number of ranges per shuffle partition.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows, min_id = docs.selectExpr("count(*)", "ifnull(min(doc_id), 0)").first()
    sample_modulus = n_rows // (_RANGES_PER_PARTITION * n_partitions) + 1
    sampled_ids = (
        docs.select("doc_id")
        .filter(xxhash64("doc_id") % sample_modulus == 0)
        .distinct()
    )
    boundaries = sorted({min_id, *(row.doc_id for row in sampled_ids.collect())})
    starts = array_literal(boundaries, "bigint")
    doc_id = col("doc_id")
    range_index = F.aggregate(
        array_literal(
            [2**bit for bit in range(len(boundaries).bit_length(), -1, -1)], "int"
        ),
        lit(0),
        lambda acc, step: when(get(starts, acc + step) <= doc_id, acc + step).otherwise(
            acc
        ),
    )
    replica_flags = F.slice(
        lit([False, True]), 1, (get(starts, "own") == doc_id).cast("int") + 1
    )
    replicated = docs.withColumn("own", range_index).withColumn(
        "is_guest", explode_outer(replica_flags)
    )
    target_range = pmod(col("own") - col("is_guest").cast("int"), F.size(starts))
    return replicated.withColumn("range", target_range).repartition(
        n_partitions, "range"
    )


def _passes_length_filter(
    left_size: Column, right_size: Column, min_similarity: float
) -> Column:
    gap = F.abs(
        length_partition(left_size, min_similarity)
        - length_partition(right_size, min_similarity)
    )
    return (gap <= 1) & (
        least(left_size, right_size)
        >= greatest(left_size, right_size) * min_similarity - 1e-9
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.aggregate(array(), value, lambda acc, _: acc, func)
