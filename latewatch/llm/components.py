"""Join-based connected components (Liu and Tarjan 2019, "Simple concurrent labeling algorithms")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in a two-column edge list with the minimum id in its component, as ``class_id``.

    The minimum ids themselves have no output row. In each iteration, every vertex with a smaller neighbour selects the
    smallest as its parent. Parent edges are shortcut to the grandparent, and all other edges are redirected to the
    parents of their endpoints. The edge count never grows, and the iteration count is logarithmic in component size,
    or O(log^2 n) at worst. Each iteration is materialized, so losing an executor recomputes at most that iteration.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.filter("high != low"), "links")
    while not _is_star_forest(edges):
        parents = edges.groupBy("high").agg(F.min("low"))
        hot_keys = HotKeys(edges)
        with_parents = lookup_join(
            edges, parents.toDF("high", "of_high"), "high", hot=hot_keys
        )
        with_parents = lookup_join(
            with_parents, parents.toDF("low", "of_low"), "low", hot=hot_keys
        )
        updated = with_parents.selectExpr(
            "if(low = of_high, high, of_high) AS one", "coalesce(of_low, low) AS other"
        )
        updated = updated.filter("one != other").selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
        edges = materialize(updated.distinct(), "links")
    return edges.toDF("doc_id", "class_id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an edge to a smaller id has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (id, is_high)")
    return (
        not endpoints.groupBy("id")
        .agg(F.expr("sum(is_high) > 0 AND count(*) > 1 AS moves"))
        .filter("moves")
        .count()
    )
