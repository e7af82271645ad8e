"""Link similar members within groups of any size, without materializing all pairs.

Each group is split into blocks of bounded size, and a task processes a *tile* of one or two blocks.
It finds the tile's connected components and emits one edge per member, to its component's root.
First, every block is compared with block 0. Members that reach the group's most common root are
already connected and needn't be compared with each other, so a huge group of near duplicates takes
linear time. Only the remaining members are then compared with all blocks. Nothing is capped: the
edges give the same components as an all-pairs comparison.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambista import settings
from cambista.llm.arrays import run_offsets
from cambista.llm.corpus import Columns, map_batches, stored

Matcher = Callable[[int, np.ndarray], np.ndarray]
"""Takes a member's index and candidate indices in a tile; returns a mask of similar candidates."""

_TILE_KEYS = ["group", "low", "high"]
_ROOTS_SCHEMA = "group long, node long, root long, is_open boolean"


def link_within_groups(
    members: DataFrame, matcher: Callable[[pa.Array], Matcher], block_bytes: int
) -> DataFrame:
    """Return edges from ``node`` to ``root`` that connect the similar members of each group.

    `members` has the columns ``group``, ``node``, the ``payload`` that `matcher` compares,
    and ``group_bytes``, the total payload size of the group.
    """
    n_blocks = F.ceil(F.col("group_bytes") / block_bytes)
    members = members.withColumn("n_blocks", F.greatest(n_blocks, F.lit(1)))
    last_block = F.col("n_blocks") - 1
    block = _assign_block(F.col("n_blocks"))
    partner_blocks = F.when(
        block == 0, F.sequence(F.least(F.lit(1), last_block), last_block)
    )
    tiles = members.withColumn(
        "high", F.explode(partner_blocks.otherwise(F.array(block)))
    )
    roots = stored(
        _connect_tiles(tiles.withColumn("low", F.lit(0)), matcher), "tile-roots"
    )
    if not roots.where("is_open").isEmpty():
        roots = roots.union(_connect_tiles(_remaining_tiles(members, roots), matcher))
    return roots.select("node", "root").where("node != root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to ``root``, the smallest node in its component. Roots get no row.

    In each iteration, every node picks its smallest neighbour as its parent, and edges are rewired
    to the parents of their endpoints. Paths shrink geometrically, and the edge count never grows.
    """
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    edges = stored(edges.select(*endpoints).where("node != root").distinct(), "links")
    while True:
        parents = stored(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        new_root = F.coalesce("above", "root")
        rewired = joined.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.greatest("parent", new_root))
            .alias("node"),
            F.least("parent", new_root).alias("root"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("has_moved"),
        )
        rewired = rewired.where("node != root").groupBy("node", "root")
        rewired = stored(
            rewired.agg(F.bool_or("has_moved").alias("has_moved")), "links"
        )
        edges = rewired.drop("has_moved")
        if rewired.where("has_moved").isEmpty():
            return edges


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), n_blocks)


def _remaining_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build the second-pass tiles, which compare pending members with their whole group.

    A member is resolved if it reached the group's most common root, and pending otherwise. Pending
    members are assigned to the group's first blocks, and resolved members to the rest.
    """
    roots = roots.where("is_open")
    root_counts = roots.groupBy("group", "root").count()
    top_root = F.max(F.struct("count", "root"))["root"].alias("root")
    top_roots = stored(root_counts.groupBy("group").agg(top_root), "common-roots")
    resolved = (
        roots.join(top_roots, ["group", "root"])
        .select("group", "node", "root")
        .distinct()
    )
    is_pending = F.col("root").isNull()
    open_members = members.where("n_blocks > 2").join(
        resolved, ["group", "node"], "left"
    )
    open_members = stored(open_members, "open-groups", is_bulky=True)

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.max("n_blocks") * F.count_if(condition) / F.count("*"))

    block_counts = open_members.groupBy("group").agg(
        count_blocks(is_pending).alias("n_loose"),
        count_blocks(~is_pending).alias("n_settled"),
    )
    n_pending = F.col("n_loose")
    n_resolved = F.col("n_settled")
    block = F.when(is_pending, _assign_block(n_pending)).otherwise(
        n_pending + _assign_block(n_resolved)
    )
    n_partners = F.when(is_pending, n_pending + n_resolved).otherwise(n_pending)
    return (
        open_members.join(
            stored(block_counts.where(n_pending > 0), "open-blocks"), "group"
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
    )


def _connect_tiles(
    tiles: DataFrame, matcher: Callable[[pa.Array], Matcher]
) -> DataFrame:
    """Find each member's root within its tile. ``is_open`` flags groups that span several tiles."""

    def connect_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, offsets in _iter_complete_tiles(batches):
            nodes = rows["node"].to_numpy()
            roots = nodes.copy()
            for start, end in zip(offsets, offsets[1:]):
                match_fn = matcher(rows["payload"][start:end])
                roots[start:end] = nodes[
                    start + _component_roots(end - start, match_fn)
                ]
            is_open = rows["n_blocks"].to_numpy() > 2
            columns = rows["group"].to_numpy(), nodes, roots, is_open
            yield [column[is_open | (roots != nodes)] for column in columns]

    rows = tiles.select(*_TILE_KEYS, "node", "n_blocks", "payload")
    rows = rows.repartition(
        settings.get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    )
    # Sort block 0 first so that the tiles that share it choose consistent roots.
    rows = rows.sortWithinPartitions(
        *_TILE_KEYS, _assign_block(F.col("n_blocks")), "node"
    )
    return map_batches(rows, connect_partition, _ROOTS_SCHEMA)


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield sorted batches with their tile offsets, buffering the last tile until it's complete."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        offsets = run_offsets(*(rows[name].to_numpy() for name in _TILE_KEYS)).tolist()
        buffered = [rows.slice(offsets[-2])]
        yield rows.slice(0, offsets[-2]), offsets[:-1]
    for rows in buffered:
        yield rows, [0, len(rows)]


def _component_roots(n: int, match_fn: Matcher) -> np.ndarray:
    """Return the smallest index in the connected component of each of the `n` members.

    Each member is compared only with members that haven't been visited yet.
    """
    roots = np.arange(n)
    unvisited = np.arange(n)
    frontier = []
    while len(unvisited) > (0 if frontier else 1):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        member = frontier.pop()
        is_similar = match_fn(member, unvisited)
        roots[unvisited[is_similar]] = roots[member]
        frontier += unvisited[is_similar].tolist()
        unvisited = unvisited[~is_similar]
    return roots
