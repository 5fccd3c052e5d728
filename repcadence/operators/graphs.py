"""Graph traversal to any depth, in a number of iterations logarithmic in that depth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import column
from repcadence.operators.joins import lookup_join
from repcadence.session import materialized

_ID_ORDERED_PASSES = 3


def find_ancestors(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Pair each node with itself and each of its ancestors, as ``node`` and ``ancestor``.

    A null or unknown parent ends a path, and nodes in a cycle are ancestors of each other. Uses
    pointer jumping: each iteration doubles the length of paths that have not ended or cycled.
    """
    paths = nodes.select(
        F.col(node_col).alias("node"),
        F.array(node_col).alias("chain"),
        F.col(parent_col).alias("next"),
    )
    is_incomplete = ~F.array_contains("chain", F.col("next"))
    while not paths.where(is_incomplete).isEmpty():
        ancestor_paths = paths.toDF("next", "chain_above", "next_above")
        merged_path = F.coalesce(F.array_union("chain", "chain_above"), "chain")
        extended_paths = paths.join(ancestor_paths, "next", "left").select(
            "node", merged_path, "next_above"
        )
        paths = materialized(extended_paths.toDF("node", "chain", "next"))
    return paths.select("node", F.explode("chain").alias("ancestor"))


def _relabel_nodes(
    df: DataFrame, node_col: str, leaders: DataFrame, salt_col: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined_df = lookup_join(
        df, leaders.toDF(node_col, "_leader"), [node_col], spread_by=[salt_col]
    )
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).drop(
        "_leader"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialized(
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _assign_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in the given iteration."""

    def rank(node: Column | str) -> Column:
        return (
            column(node)
            if iteration < _ID_ORDERED_PASSES
            else F.xxhash64(F.lit(iteration), node)
        )

    candidate = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
    return endpoints.groupBy("node").agg(
        F.min_by(candidate, rank(candidate)).alias("component")
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with the representative node of its ``component``.

    ``edge_list`` has two columns of node ids. Each iteration contracts every node into the
    lowest-ranked of itself and its neighbours, which never adds an edge. The first iterations rank
    by id, so a group directly linked to its smallest member collapses in one step. Later ones rank
    by hash, which shrinks even a long path by a constant fraction (Boegeholz, Brand and Todor,
    ICDE 2020).
    """
    edges = _deduplicate_edges(edge_list.toDF("a", "b"))
    leader_mappings = []
    while not (leader_mappings and edges.isEmpty()):
        leaders = materialized(_assign_leaders(edges, len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders, "b"), "b", leaders, "a")
        )

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = materialized(
            _relabel_nodes(leaders, "component", components, "node")
        )
    return components
