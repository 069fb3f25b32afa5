"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.joins import join_lookup
from tastegrid.sources.workspace import materialize


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Label connected components by randomised contraction, returning ``node, label`` for ``node, other`` edges.

    In each iteration, every node points to its lowest-hash neighbour under a new seed. It is labelled
    with that neighbour or the node that neighbour points to, whichever hashes lower. Merging nodes
    with equal labels removes a constant fraction of them, so even a long chain converges in a
    logarithmic number of iterations.
    """
    label_mappings = []
    for seed in count():
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        pointers = symmetric_edges.groupBy("node").agg(
            F.expr(f"min_by(other, xxhash64({seed}, other)) AS near")
        )
        two_hop_pointers = join_lookup(
            pointers, pointers.toDF("near", "far"), "near", "left"
        )
        lowest_hash_node = F.expr(
            f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far)"
        )
        mapping = materialize(
            two_hop_pointers.select("node", lowest_hash_node.alias("label"))
        )
        label_mappings.append(mapping)
        edges = materialize(
            join_lookup(
                join_lookup(edges, mapping, "node"),
                mapping.toDF("other", "other_label"),
                "other",
            )
            .filter("label <> other_label")
            .selectExpr(
                "least(label, other_label) AS node",
                "greatest(label, other_label) AS other",
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = join_lookup(
            mapping, labels.toDF("label", "final_label"), "label", "left"
        )
        labels = resolved.select(
            "node", F.coalesce("final_label", "label").alias("label")
        )
    return labels
