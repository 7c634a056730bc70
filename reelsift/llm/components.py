"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each node is labeled with the first node, in a random order, among itself and its neighbors. Nodes with the same
label are contracted into one node of a smaller graph, until no edges remain. This takes a logarithmic number of
iterations even for a long chain, and a node's neighbors are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.session import broadcast_if_small, materialize, new_scratch_path, sql


def _materialize_as_table(edges: DataFrame) -> DataFrame:
    """Write the edges to Parquet and read them back to reset Spark's size estimate.

    A checkpoint would keep the estimate, which is cubed on every iteration until query planning stalls.
    """
    scratch_path = new_scratch_path(edges.sparkSession)
    edges.write.parquet(scratch_path)
    return edges.sparkSession.read.schema(edges.schema).parquet(scratch_path)


def _compute_node_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> str:
        # Input edges often form stars around their smallest node, which natural ordering contracts in one iteration.
        return f"xxhash64({node_col}, {iteration})" if iteration else node_col

    candidate_labels = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({sort_key('a')} < {sort_key('b')}, a, b) AS offer",
    )
    return candidate_labels.groupBy("node").agg(
        F.expr(f"min_by(offer, {sort_key('offer')}) AS name")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, return each non-isolated ``node`` with its smallest reachable node as ``component``."""
    edges = _materialize_as_table(edges.select("a", "b").filter("a != b").distinct())
    label_history = []
    while num_edges := edges.count():
        labels = materialize(_compute_node_labels(edges, len(label_history)))
        label_history.append((labels, 2 * num_edges))
        contracted_edges = sql(
            """
            SELECT DISTINCT least(x.name, y.name) AS a, greatest(x.name, y.name) AS b
            FROM $edges JOIN $names x ON a = x.node JOIN $names y ON b = y.node
            WHERE x.name != y.name
            """,
            edges=edges,
            names=broadcast_if_small(labels, 2 * num_edges),
        )
        edges = _materialize_as_table(contracted_edges)
    if not label_history:
        return edges.selectExpr("a AS node", "b AS component")

    final_labels, max_final_nodes = label_history.pop()
    for labels, max_nodes in reversed(label_history):
        final_labels = sql(
            "SELECT n.node, coalesce(f.name, n.name) AS name FROM $names n LEFT JOIN $final f ON n.name = f.node",
            names=labels,
            final=broadcast_if_small(final_labels, max_final_nodes),
        )
        max_final_nodes = max_nodes
    component_ids = materialize(
        final_labels.groupBy("name").agg(F.min("node").alias("component"))
    )
    return final_labels.join(
        broadcast_if_small(component_ids, max_final_nodes), "name"
    ).select("node", "component")
