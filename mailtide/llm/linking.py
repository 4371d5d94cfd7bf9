"""Group similar documents into connected components by blocking key, using only DataFrames.

Candidate pairs are never materialized. Each key has a representative document (its *leader*), and
the documents assigned to a leader are compared in *tiles* of bounded size. A skewed group spans
many tiles, but the leader is replicated to all of them, which connects the group in linear work.
Any remaining edge must involve a document outside the largest component of some leader's group,
so a second pass compares only those documents against the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from mailtide.operators.frames import aggregate
from mailtide.sources.scratch import ScratchDir

# Target total of set elements per tile. Each set also adds a fixed overhead of _SET_WEIGHT.
TILE_WEIGHT = 1_000_000
_SET_WEIGHT = 200
_NUM_SALTS = 256


def with_group_minimum(
    df: DataFrame, key: str, value: Column | str, output_col: str
) -> DataFrame:
    """Add the minimum ``value`` per ``key``. Salting distributes hot keys across tasks."""
    salted = df.withColumn("salt", pmod(xxhash64(value), lit(_NUM_SALTS)))
    partial_mins = salted.groupBy(key, "salt").agg(F.min(value).alias(output_col))
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted.join(_hint_shuffle_join(group_mins), [key, "salt"]).drop("salt")


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Reduce (``doc_id``, ``other``) edges to one from each non-root id to its component's minimum.

    Alternates large-star and small-star steps (Kiveris et al. 2014), materializing each iteration.
    """
    edges = scratch.store(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "doc_id"))
        neighbors = with_group_minimum(symmetric_edges, "doc_id", "other", "lowest")
        large_star = neighbors.filter("other > doc_id").selectExpr(
            "other as doc_id", "least(lowest, doc_id) as other"
        )
        small_star = with_group_minimum(
            large_star, "doc_id", "other", "lowest"
        ).selectExpr("if(other = lowest, doc_id, other) as doc_id", "lowest as other")
        edges = scratch.store(small_star.distinct())
    return edges


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` from :func:`connected_components`, defaulting to ``doc_id``."""
    joined = df.join(_hint_shuffle_join(components), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("other", "doc_id")).drop("other")


def find_similar_components(
    profiles: DataFrame,
    probe: Callable[[DataFrame], DataFrame],
    compare: Callable[[DataFrame], DataFrame],
    scratch: ScratchDir,
    whole_tiles: bool = False,
    screen: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the :func:`connected_components` of similar documents that share a blocking key.

    ``profiles`` has ``doc_id``, a set's ``size``, ``content`` and ``digest``, and a ``centrality``,
    where higher values make better leaders. Documents with the same digest are linked directly.
    The smallest id per digest is passed to ``probe``, which emits one row per blocking ``key``.

    ``compare`` receives profiles with ``tile``, ``component_id``, ``is_row`` and ``is_column``. It
    returns edges (``doc_id``, ``other``) connecting the components of each similar row and column
    in a tile. With ``whole_tiles``, every member of a first-pass tile is a row, not only the
    leader. This resolves small groups in one pass and suits a ``compare`` function that skips
    already connected pairs.

    ``screen`` receives the second-pass candidate profiles with their ``component_id``, and returns
    the ``doc_id`` of those that may be similar to a document in another component.
    """
    metadata = profiles.drop("content")
    digest_groups = scratch.store(
        with_group_minimum(metadata, "digest", "doc_id", "other")
    )
    rank_expr = f"struct(-centrality, doc_id, size + {_SET_WEIGHT} as weight) as rank"
    keys = probe(digest_groups.filter("doc_id = other").drop("other")).selectExpr(
        "key", rank_expr
    )
    leaders = aggregate(
        keys, ["key"], "min(rank).doc_id as leader", "count(*) as n"
    ).filter("n > 1")
    # Materializing the leaders makes this a plain join, so AQE can split its skewed partitions.
    members = keys.join(_hint_shuffle_join(scratch.store(leaders.drop("n"))), "key")
    members = scratch.store(
        members.select("rank.doc_id", "rank.weight", "leader").distinct()
    )

    def update_components(known_edges: DataFrame, assignments: DataFrame) -> DataFrame:
        tiles = assignments.withColumn(
            "tile", xxhash64("leader", "tile_row", "tile_column")
        )
        new_edges = compare(tiles.join(_hint_shuffle_join(profiles), "doc_id"))
        return connected_components(known_edges.union(new_edges), scratch)

    tile_counts = aggregate(
        members, ["leader"], f"ceil(sum(weight) / {TILE_WEIGHT}) as n_columns"
    )
    large_groups = scratch.store(tile_counts.filter("n_columns > 1"))
    assignments = _build_leader_tiles(
        members.join(large_groups, "leader", "left").fillna(1), whole_tiles
    )
    components = update_components(digest_groups.select("doc_id", "other"), assignments)
    if whole_tiles and large_groups.isEmpty():
        return components
    unresolved = (
        members.join(large_groups, "leader", "left_semi") if whole_tiles else members
    )
    if screen:
        unresolved_ids = scratch.store(
            with_component_id(unresolved.select("doc_id").distinct(), components)
        )
        candidate_ids = scratch.store(
            screen(profiles.join(_hint_shuffle_join(unresolved_ids), "doc_id"))
        )
        if candidate_ids.isEmpty():
            return components
        unresolved = unresolved.join(
            _hint_shuffle_join(candidate_ids), "doc_id", "left_semi"
        )
    return update_components(
        components,
        _build_residual_tiles(with_component_id(unresolved, components), scratch),
    )


def _build_leader_tiles(members: DataFrame, whole_tiles: bool) -> DataFrame:
    """Assign each member to one tile of its group, and replicate the leader to all of them."""
    hashed_tile = "array(pmod(xxhash64(doc_id), n_columns))"
    all_tiles = "sequence(0, n_columns - 1)"
    return members.selectExpr(
        "leader",
        "doc_id",
        "doc_id as component_id",
        "0L as tile_row",
        f"explode(if(doc_id = leader, {all_tiles}, {hashed_tile})) as tile_column",
        f"{whole_tiles} or doc_id = leader as is_row",
        "true as is_column",
    )


def _build_residual_tiles(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Build a tile grid per leader: members outside the largest component against all members."""
    component_weights = aggregate(
        members, ["leader", "component_id"], "sum(weight) as weight"
    )
    grids = aggregate(
        component_weights,
        ["leader"],
        "max(struct(weight, component_id)).component_id as main",
        f"ceil(sum(weight) / {TILE_WEIGHT}) as n_columns",
        f"ceil((sum(weight) - max(weight)) / {TILE_WEIGHT}) as n_rows",
    ).filter("n_rows > 0")
    members = members.join(scratch.store(grids), "leader")
    id_cols = ["leader", "doc_id", "component_id"]
    row_members = members.filter("component_id != main").selectExpr(
        *id_cols,
        "pmod(xxhash64(doc_id), n_rows) as tile_row",
        "explode(sequence(0, n_columns - 1)) as tile_column",
        "true as is_row",
    )
    column_members = members.selectExpr(
        *id_cols,
        "explode(sequence(0, n_rows - 1)) as tile_row",
        "pmod(xxhash64(doc_id), n_columns) as tile_column",
        "false as is_row",
    )
    return row_members.union(column_members).withColumn("is_column", ~col("is_row"))


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is broadcast, since both grow with the corpus.

    Spark estimates size from compressed files and ignores the rows added by ``explode``, so an
    input estimated at a few megabytes can actually be hundreds.
    """
    return df.hint("merge")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = (
        "greatest(doc_id, other) as doc_id",
        "least(doc_id, other) as other",
    )
    return edges.filter("doc_id != other").selectExpr(*endpoint_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree one."""
    endpoints = edges.selectExpr("stack(2, doc_id, 1, other, 0) as (id, downward)")
    degrees = aggregate(endpoints, ["id"], "sum(downward) as downward", "count(*) as n")
    return degrees.filter("downward > 0 and n > 1").count() == 0
