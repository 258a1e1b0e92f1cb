"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration ranks the nodes in a new pseudo-random order, relabels every node with the lowest-ranked
of itself and its neighbours, and drops the resulting self-loops. The graph shrinks by a constant
factor on average, so even a long chain converges in a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` in an edge list with columns `a` and `b`."""
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for seed in count():
        mapping = materialize(_label_by_min_neighbour(edges, seed))
        mappings.append(mapping)
        contracted = lookup_join(
            edges, a=mapping.toDF("a", "new_a"), b=mapping.toDF("b", "new_b")
        ).filter("new_a != new_b")
        edges = materialize(
            contracted.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct()
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    while mappings:
        joined = lookup_join(
            mappings.pop(), "left", component=labels.toDF("component", "final")
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("node"))
        for column in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
