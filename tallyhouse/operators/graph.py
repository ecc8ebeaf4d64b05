"""Graph algorithms built on iterative joins. Both take a number of iterations logarithmic in the longest path."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import fits_broadcast, join_lookup
from tallyhouse.scratch import materialize, materialize_compactly

ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node) and component ``size`` for each node in the ``(a, b)`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration labels every node with the
    lowest-hash node among itself and its neighbours, then drops edges whose endpoints share a label.
    The first iterations use the minimum node instead, which immediately resolves the star graphs most callers pass.
    """
    edges = materialize_compactly(edges.select("a", "b"))
    labels = None
    for iteration in count():
        new_labels = materialize_compactly(_propagate_labels(edges, iteration))
        if labels is None:
            labels = new_labels
        else:
            labels = _relabel(labels, "label", new_labels, spread="node")
            # A salted lookup references its input twice, so chaining them would double the plan every iteration.
            labels = (
                labels if fits_broadcast(new_labels) else materialize_compactly(labels)
            )
        relabelled = _relabel(
            _relabel(edges, "a", new_labels, spread="b"), "b", new_labels, spread="a"
        )
        contracted = relabelled.filter("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize_compactly(contracted.distinct())
        if edges.isEmpty():
            break
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    components = (
        components if fits_broadcast(components) else materialize_compactly(components)
    )
    return join_lookup(labels, components, ["label"], spread="node", how="inner").drop(
        "label"
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node's root by following ``(node, parent)`` edges, one per node, to an ancestor with no parent.

    Returns ``node``, ``root`` and ``depth``; the last two are null if the node's path leads into a cycle.
    Uses pointer jumping, which doubles the distance covered in each iteration. Every iteration resolves at
    least one remaining acyclic path, so an iteration that resolves none means only cycles remain.
    """
    non_roots = edges.select(col("node").alias("root"), lit(False).alias("done"))
    initial_paths = edges.select(
        "node", col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
    )
    current = materialize(
        join_lookup(initial_paths, non_roots, ["root"], spread="node").fillna(
            {"done": True}
        )
    )
    resolved_paths: list[DataFrame] = []
    while True:
        resolved_count, pending_count = current.agg(
            count_if("done"), count_if(~col("done"))
        ).first()
        all_paths = reduce(DataFrame.unionByName, resolved_paths, current)
        if not resolved_count or not pending_count:
            return all_paths.select(
                "node", *[when(col("done"), col(c)).alias(c) for c in ("root", "depth")]
            )
        next_hops = all_paths.select(
            col("node").alias("root"), struct("root", "depth", "done").alias("next")
        )
        joined = join_lookup(
            current.filter(~col("done")),
            next_hops,
            ["root"],
            spread="node",
            how="inner",
        )
        resolved_paths.append(current.filter("done"))
        depth = (col("depth") + col("next.depth")).alias("depth")
        current = materialize(joined.select("node", "next.root", depth, "next.done"))


def _propagate_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        rank = (
            lit(0) if iteration < ORDERED_PASSES else xxhash64(lit(iteration), endpoint)
        )
        return struct(rank.alias("rank"), col(endpoint).alias("label"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_endpoint("a"), rank_endpoint("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["label"].alias("label"))


def _relabel(
    df: DataFrame, column: str, new_labels: DataFrame, spread: str
) -> DataFrame:
    label_lookup = new_labels.select(
        col("node").alias(column), col("label").alias("_adopted")
    )
    joined = join_lookup(df, label_lookup, [column], spread)
    return joined.withColumn(column, coalesce("_adopted", column)).drop("_adopted")
