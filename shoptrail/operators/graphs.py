"""Graph reachability on edge lists with bigint `src` and `dst` node ids.

Each iteration is materialized to shared storage, which truncates the query plan and tolerates executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptrail.operators.joins import skewed_join
from shoptrail.workspace import materialize_as_parquet

# Number of BFS levels to compact into one table, to bound the query plan depth on deep graphs.
LEVELS_PER_TABLE = 16


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge, preserving the other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def breadth_first_search(edges: DataFrame, start: int) -> DataFrame:
    """Return each `node` reachable from `start`, its `depth`, and `via`, its smallest predecessor one level up."""
    edges = materialize_as_parquet(edges)
    frontier = edges.sparkSession.range(start, start + 1).selectExpr(
        "id AS node", "0L AS depth", "bigint(NULL) AS via"
    )
    levels, frontier_size, visited_size = [], 1, 0
    while frontier_size:
        levels = [*levels, frontier]
        visited_size = visited_size + frontier_size
        visited = reduce(DataFrame.unionByName, levels)
        if len(levels) == LEVELS_PER_TABLE:
            levels = [visited := materialize_as_parquet(visited)]
        out_edges = skewed_join(
            edges,
            frontier.selectExpr("node AS src", "depth"),
            ["src"],
            lookup_rows=frontier_size,
        )
        neighbours = out_edges.groupBy(expr("dst AS node")).agg(
            expr("min(depth) + 1 AS depth"), expr("min(src) AS via")
        )
        frontier = materialize_as_parquet(
            skewed_join(
                neighbours, visited.select("node"), ["node"], "left_anti", visited_size
            )
        )
        frontier_size = frontier.count()
    return visited


def relabel_edges(
    edges: DataFrame, labels: DataFrame, label_rows: int | None = None
) -> DataFrame:
    """Replace both endpoints of every edge with the `label` of the matching `node`."""
    for endpoint in ("src", "dst"):
        joined = skewed_join(
            edges,
            labels.selectExpr(f"node AS {endpoint}", "label"),
            [endpoint],
            lookup_rows=label_rows,
        )
        edges = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def compose_labels(
    fine: DataFrame, coarse: DataFrame, coarse_rows: int | None = None
) -> DataFrame:
    """Map each label in `fine` through `coarse`, leaving unmatched labels unchanged."""
    joined = skewed_join(
        fine,
        coarse.selectExpr("node AS label", "label AS merged"),
        ["label"],
        "left",
        coarse_rows,
    )
    return joined.selectExpr("node", "coalesce(merged, label) AS label")


def label_by_smallest_node(labels: DataFrame) -> DataFrame:
    """Relabel each group with its smallest node id."""
    return compose_labels(
        labels, labels.groupBy("label").agg(F.min("node")).toDF("node", "label")
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected graph with its connected component's representative node as `label`.

    Uses randomized contraction: each iteration labels every node with the lowest-hash node among itself and its
    neighbours, then merges nodes that share a label. Reseeding the hash each time removes a roughly constant fraction
    of the nodes regardless of topology, so even a long chain takes only O(log n) iterations.
    """
    edges = materialize_as_parquet(edges.select("src", "dst"))
    contractions, edge_count = [], edges.count()
    while edge_count or not contractions:
        candidates = edges.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, name)"
        )
        representatives = materialize_as_parquet(
            candidates.groupBy("node").agg(
                expr(f"min_by(name, xxhash64({len(contractions)}, name)) AS label")
            )
        )
        contractions.append((representatives, 2 * edge_count))
        remaining_edges = relabel_edges(edges, *contractions[-1]).filter("src != dst")
        edges = materialize_as_parquet(
            remaining_edges.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            ).distinct()
        )
        edge_count = edges.count()

    labels, max_label_rows = contractions.pop()
    for fine_labels, max_fine_rows in reversed(contractions):
        labels = compose_labels(fine_labels, labels, max_label_rows)
        max_label_rows = max_fine_rows
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected graph with the smallest node id in its connected component as `label`."""
    return label_by_smallest_node(materialize_as_parquet(component_labels(edges)))
