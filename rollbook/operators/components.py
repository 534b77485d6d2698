"""Connected components of a graph stored as a DataFrame of edges.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The edge count never exceeds that of the input, and each iteration roughly halves long paths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_dimension
from rollbook.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` connected to another, with its smallest reachable node as ``component``."""
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("anchor"),
    )
    checkpointer = IterationCheckpointer()
    parents, metrics = checkpointer.store(
        directed_edges.filter(F.col("node") != F.col("anchor")).distinct(),
        moved=F.count("*"),
    )
    while metrics["moved"]:
        parents, metrics = checkpointer.store(
            _merge_parents(_compress_paths(parents.drop("moved"))),
            moved=F.count_if("moved"),
        )
    members = parents.select("node", F.col("anchor").alias("component"))
    return members.unionByName(
        members.select(F.col("component").alias("node"), "component").distinct()
    )


def _min_parent_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("anchor").alias("least")
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent (``anchor``) to that parent's smallest parent, if it has one."""
    joined_df = join_dimension(
        edges, _min_parent_per_node(edges, "anchor"), ["anchor"], "left"
    )
    return joined_df.select(
        "node",
        F.coalesce("least", "anchor").alias("anchor"),
        F.isnotnull("least").alias("moved"),
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    is_extra_parent = F.col("anchor") != F.col("least")
    joined_df = join_dimension(
        edges, _min_parent_per_node(edges, "node"), ["node"]
    ).select(
        F.when(is_extra_parent, F.col("anchor")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("anchor"),
        (is_extra_parent | F.col("moved")).alias("moved"),
    )
    return joined_df.groupBy("node", "anchor").agg(F.bool_or("moved").alias("moved"))
