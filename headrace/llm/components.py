"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame

from headrace.functions.sql import aggregate, project
from headrace.operators.joins import lookup_join
from headrace.storage.scratch import estimate_input_bytes, materialize

_BYTES_PER_FILE = 16 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes get no row of their own. Uses the alternating small-star/large-star algorithm from Kiveris et al.,
    "Connected components in MapReduce and beyond" (2014), which rewrites edges until every component is a star around
    its root. The edge count never grows, and a long chain converges in a roughly logarithmic number of iterations.
    The edges of a high-degree node are only combined in aggregations and in joins that Spark can split.
    """
    parent_edges = materialize(
        project(edges.filter("a != b"), node="greatest(a, b)", root="least(a, b)")
    )
    num_files = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(parent_edges) // _BYTES_PER_FILE,
    )
    while True:
        parent_edges = materialize(
            _run_large_star(_run_small_star(parent_edges))
            .distinct()
            .coalesce(num_files)
        )
        if _is_forest_of_stars(parent_edges):
            return parent_edges


def _run_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, aggregate(edges, ["node"], smallest="min(root)"), ["node"]
    )
    return project(
        joined, node="IF(root = smallest, node, root)", root="smallest"
    ).distinct()


def _run_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    min_neighbours = aggregate(
        project(edges, root="node", above="root"), ["root"], smallest="min(above)"
    )
    return project(
        lookup_join(edges, min_neighbours, ["root"]),
        "node",
        root="coalesce(smallest, root)",
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, TRUE, root, FALSE) AS (node, is_larger)"
    )
    degrees = aggregate(
        endpoints, ["node"], edges="count(*)", has_smaller="bool_or(is_larger)"
    )
    return not degrees.filter("has_smaller AND edges > 1").count()
