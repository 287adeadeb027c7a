"""Graph closures computed by iterative joins. The number of iterations is logarithmic in the path length.

Every iteration is staged to truncate lineage, so plans stay short and losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.storage import frees_scratch, stage_and_count

_JUMPS_PER_STEP = 3


@frees_scratch
def find_roots(links: DataFrame) -> DataFrame:
    """Find the root of each node in `links` (`node`, `parent`; one row per node that has a parent).

    Returns `node`, `root` and `depth` for each of those nodes. Root and depth are null for a node that is on a
    cycle or leads into one. Each iteration applies several pointer jumps, multiplying the distance covered. If an
    iteration resolves no node, the remaining nodes can never reach a root and the loop stops.
    """
    paths = links.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS done"
    )
    paths, n_unresolved = stage_and_count(paths, ~F.col("done"))
    prev_n_unresolved = None
    while n_unresolved and n_unresolved != prev_n_unresolved:
        ancestor_paths = paths.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_done"
        )
        active_paths = paths.filter("NOT done")
        for _ in range(_JUMPS_PER_STEP):
            active_paths = active_paths.join(
                ancestor_paths, "ancestor", "left"
            ).selectExpr(
                "node",
                "coalesce(next_ancestor, ancestor) AS ancestor",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_done, true) AS done",
            )
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = stage_and_count(
            active_paths.union(paths.filter("done")), ~F.col("done")
        )
    return paths.selectExpr(
        "node", "if(done, ancestor, NULL) AS root", "if(done, depth, NULL) AS depth"
    )


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected `edges` (`a`, `b`) with the minimum node of their component.

    Returns `node` and `component` for every node except those minimum nodes. Each iteration links every node to its
    smallest lower-valued neighbour and contracts the resulting trees; two iterations at least halve a component.
    """
    labels = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    while True:
        canonical_edges = edges.filter("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, n_edges = stage_and_count(canonical_edges.distinct())
        if not n_edges:
            return labels
        parent_links = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        root_mapping = find_roots(parent_links).select(
            "node", F.col("root").alias("component")
        )
        labels = _relabel(labels, "component", root_mapping).unionByName(root_mapping)
        edges = _relabel(_relabel(edges, "a", root_mapping), "b", root_mapping)


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.toDF(column, "_moved_to"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_moved_to", column)).select(
        df.columns
    )
