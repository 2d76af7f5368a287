"""Community detection using the Louvain method (Blondel et al., 2008) with synchronous node updates.

Each node moves to the neighbouring community with the highest modularity gain. Each community is then contracted into
one node, and the process repeats on the coarser graph. Integer weights and tie-breaking by id make it deterministic.
"""

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.operators.graphs import (
    add_reverse_edges,
    compose_labels,
    label_by_smallest_node,
    relabel_edges,
)
from shoptrail.operators.joins import skewed_join
from shoptrail.workspace import (
    checkpoint_df,
    checkpoint_with_metrics,
    materialize_as_parquet,
)

MAX_SWEEPS = 100
# A level converges when the nodes moved in a sweep account for less than this fraction of the total degree.
CONVERGENCE_SHARE = 0.02


@dataclass(frozen=True)
class _Level:
    """One Louvain level: a graph with symmetric edges, and its modularity with each node in its own community."""

    edges: DataFrame
    nodes: DataFrame
    node_count: int
    total_degree: int
    modularity: float

    @classmethod
    def of(cls, edges: DataFrame) -> "_Level":
        edges = materialize_as_parquet(
            edges.groupBy("src", "dst").agg(expr("sum(weight) AS weight"))
        )
        degrees = edges.groupBy(expr("src AS node")).agg(
            expr("sum(weight) AS degree"),
            expr("sum(if(src = dst, weight, 0)) AS inside"),
        )
        nodes, (node_count, total_degree, internal_weight, sum_squared_degrees) = (
            checkpoint_with_metrics(
                degrees,
                "count(*)",
                "sum(degree)",
                "sum(inside)",
                "sum(cast(degree AS decimal(18)) * degree)",
            )
        )
        modularity = (
            internal_weight / total_degree - int(sum_squared_degrees) / total_degree**2
            if node_count
            else 0.0
        )
        return cls(
            edges,
            nodes.selectExpr("node", "degree", "node AS label"),
            node_count,
            total_degree,
            modularity,
        )

    def _sweep(self, nodes: DataFrame) -> DataFrame:
        """Move each node to its highest-gain community. `volume` is the total degree of its current community.

        A node may only move to a larger community (by volume, then label), so neighbours cannot swap indefinitely.
        """
        neighbours = nodes.selectExpr(
            "node AS dst", "label AS target", "volume AS target_volume"
        )
        labelled_edges = skewed_join(
            self.edges.filter("src != dst"),
            neighbours,
            ["dst"],
            lookup_rows=self.node_count,
        )
        candidates = (
            labelled_edges.selectExpr(
                "src AS node", "target", "target_volume", "weight"
            )
            .union(nodes.selectExpr("node", "label", "volume", "0L"))
            .groupBy("node", "target", "target_volume")
            .agg(expr("sum(weight) AS weight"))
        )
        gain = f"weight - degree / {self.total_degree}D * (target_volume - if(target = label, degree, 0))"
        return (
            skewed_join(candidates, nodes, ["node"], lookup_rows=self.node_count)
            .filter(
                "target_volume > volume OR (target_volume = volume AND target >= label)"
            )
            .groupBy("node", "degree", expr("label AS former"))
            .agg(expr(f"max(struct({gain} AS gain, target)).target AS label"))
        )

    def group_nodes(self, max_sweeps: int) -> DataFrame:
        """Sweep until convergence or `max_sweeps`, and return each `node` with its community `label`."""
        nodes = self.nodes.selectExpr("*", "degree AS volume")
        for _ in range(max_sweeps):
            assignments = materialize_as_parquet(self._sweep(nodes))
            (moved_degree,) = assignments.selectExpr(
                "sum(if(label = former, 0, degree))"
            ).collect()[0]
            if moved_degree < CONVERGENCE_SHARE * self.total_degree:
                break
            volumes = assignments.groupBy("label").agg(expr("sum(degree) AS volume"))
            nodes = skewed_join(
                assignments.drop("former"),
                volumes,
                ["label"],
                lookup_rows=self.node_count,
            )
        else:
            warnings.warn(
                f"the communities had not settled after {max_sweeps} sweeps",
                stacklevel=3,
            )
        return assignments.select("node", "label")


def find_communities(
    edges: DataFrame, min_gain: float = 0.01, max_sweeps: int = MAX_SWEEPS
) -> DataFrame:
    """Return each `node` with its weighted `degree` and the smallest node id in its community as `label`.

    `edges` has `src`, `dst` and an integer `weight`, and is treated as undirected. Levels are added until the
    modularity gain drops below `min_gain`. Each level runs until it converges, or warns after `max_sweeps` sweeps.
    """
    level = _Level.of(add_reverse_edges(edges))
    degrees = level.nodes.select("node", "degree")
    labels = level.nodes.select("node", "label")
    while level.node_count:
        assignments = level.group_nodes(max_sweeps)
        next_level = _Level.of(
            relabel_edges(level.edges, assignments, level.node_count)
        )
        gain = next_level.modularity - level.modularity
        if gain > 0:
            labels = compose_labels(labels, assignments, level.node_count)
        if gain < min_gain:
            break
        level = next_level
    return degrees.join(label_by_smallest_node(checkpoint_df(labels)), "node")
