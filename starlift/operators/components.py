"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from starlift.operators.joins import coalesce_by_size, lookup_join
from starlift.workspace import Scratch, side_by_side


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` in the edges (`left`, `right`) with the lowest node id in its `component`.

    Each iteration merges every node into its leader: the minimum of itself and its neighbors under
    an ordering that changes per iteration. The graph shrinks by a constant factor each time, so
    even long chains converge quickly. The result is readable only while `scratch` is open.
    """
    edges_df = scratch.keep(_compact_edges(edges_df))
    membership_df = None
    for iteration in count():
        leaders_df = scratch.keep(
            coalesce_by_size(_select_leaders(edges_df, iteration))
        )
        contracted_df = _replace_with_leaders(
            _replace_with_leaders(edges_df, leaders_df, "left"), leaders_df, "right"
        )
        contracted_df = _compact_edges(
            contracted_df.filter(col("left") != col("right")).distinct()
        )
        if membership_df is None:
            edges_df = scratch.keep(contracted_df)
            membership_df = leaders_df
        else:
            edges_df, membership_df = side_by_side(
                edges_df.sparkSession,
                partial(scratch.keep, contracted_df),
                partial(
                    scratch.keep,
                    _replace_with_leaders(
                        membership_df, leaders_df, "leader", compact=True
                    ),
                ),
            )
        if edges_df.isEmpty():
            break
    components_df = membership_df.groupBy("leader").agg(
        F.min("node").alias("component")
    )
    return lookup_join(membership_df, components_df, ["leader"]).select(
        "node", "component"
    )


def _select_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    endpoints_df = edges_df.select(
        explode(array("left", "right")).alias("node"), "left", "right"
    )
    candidates_df = endpoints_df.select(
        "node", explode(array("left", "right")).alias("leader")
    )
    # Order by node id first: this collapses the star graphs from `_compact_edges` in one iteration.
    sort_key = xxhash64("leader", lit(iteration)) if iteration else col("leader")
    return candidates_df.groupBy("node").agg(min_by("leader", sort_key).alias("leader"))


def _replace_with_leaders(
    df: DataFrame, leaders_df: DataFrame, node_col: str, compact: bool = False
) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    joined_df = lookup_join(
        df, leaders_df.toDF(node_col, "_leader"), [node_col], compact=compact
    )
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def _compact_edges(edges_df: DataFrame) -> DataFrame:
    """Reduce the edges in each Arrow batch to star graphs, preserving connected components."""
    return coalesce_by_size(edges_df.select("left", "right")).mapInArrow(
        _reduce_to_star_graphs, "left bigint, right bigint"
    )


def _reduce_to_star_graphs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parent: dict[int, int] = {}
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(_find_root(parent, node) for node in edge)
            if min_root != max_root:
                parent[max_root] = min_root
        endpoints = [list(parent), [_find_root(parent, node) for node in parent]]
        yield pa.record_batch(
            [pa.array(nodes, pa.int64()) for nodes in endpoints], ["left", "right"]
        )


def _find_root(parent: dict[int, int], node: int) -> int:
    while node in parent:
        parent[node] = node = parent.get(parent[node], parent[node])
    return node
