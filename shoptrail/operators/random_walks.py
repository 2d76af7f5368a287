"""Random walks on weighted graphs given as edge lists with `src`, `dst` and `weight`."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shoptrail.operators.joins import skewed_join
from shoptrail.operators.skew import find_hot_keys
from shoptrail.session import get_shuffle_partitions
from shoptrail.workspace import (
    checkpoint_df,
    checkpoint_with_metrics,
    materialize_as_parquet,
)

STEPS_PER_CHECKPOINT = 5


def _propagate_mass(
    transitions: DataFrame, initial_masses: DataFrame, steps: int
) -> tuple[DataFrame, list[float]]:
    """Propagate each node's `mass` along the edges. Return the masses at each `step` and the total mass per step."""
    has_hot_keys = bool(find_hot_keys(transitions, "src"))

    def propagate_step(masses: DataFrame) -> DataFrame:
        # Without hot keys, the join reuses the previous aggregation's partitioning, so each step needs one shuffle.
        joined = (
            skewed_join(transitions, masses, ["src"])
            if has_hot_keys
            else transitions.join(masses.hint("shuffle_hash"), "src")
        )
        return joined.groupBy(expr("dst AS src")).agg(expr("sum(mass * share) AS mass"))

    history = initial_masses.selectExpr("*", "0 AS step")
    totals = []
    current = initial_masses
    for batch_start in range(1, steps + 1, STEPS_PER_CHECKPOINT):
        batch = {}
        for step in range(
            batch_start, min(batch_start + STEPS_PER_CHECKPOINT, steps + 1)
        ):
            current = propagate_step(current)
            batch[step] = current.selectExpr("*", f"{step} AS step")
        sum_exprs = [f"coalesce(sum(if(step = {step}, mass, 0)), 0)" for step in batch]
        checkpointed, batch_totals = checkpoint_with_metrics(
            reduce(DataFrame.union, batch.values()), *sum_exprs
        )
        history = history.union(checkpointed)
        totals = [*totals, *batch_totals]
        current = checkpointed.filter(f"step = {step}").drop("step")
    return history, totals


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its weighted PageRank `score` after a fixed number of iterations from uniform scores.

    Each iteration propagates scores along the edges and uniformly redistributes the teleport mass, which is the mass
    lost to damping and dangling nodes. Collecting that amount would cost one job per iteration. Because propagation is
    linear, this instead propagates a unit mass per node once, then sums the steps weighted by their teleport masses.
    """
    edges = checkpoint_df(edges)
    endpoints = edges.selectExpr("stack(2, src, weight, dst, 0L) AS (src, weight)")
    nodes, (node_count,) = checkpoint_with_metrics(
        endpoints.groupBy("src").agg(expr("sum(weight) AS leaving")), "count(*)"
    )
    if not node_count:
        return nodes.selectExpr("src AS node", "0D AS score")

    transitions = skewed_join(edges, nodes, ["src"], lookup_rows=node_count)
    transitions = checkpoint_df(
        transitions.selectExpr("src", "dst", f"{damping}D * weight / leaving AS share")
    )
    masses, step_totals = _propagate_mass(
        transitions, nodes.selectExpr("src", "1D AS mass"), iterations
    )

    teleport_masses = [1 / node_count]
    for _ in range(iterations):
        retained_mass = sum(
            teleport_mass * total
            for teleport_mass, total in zip(teleport_masses, step_totals)
        )
        teleport_masses.insert(0, (1 - retained_mass) / node_count)
    scaled_mass = col("mass") * lit(teleport_masses)[col("step")]
    return masses.groupBy(expr("src AS node")).agg(F.sum(scaled_mass).alias("score"))


def _transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Normalize each node's outgoing weights to sum to 1. Self-loops only delay a walk, so they are dropped."""
    summed = (
        transitions.filter("NOT src <=> dst")
        .groupBy("src", "dst", "succeeds")
        .agg(expr("sum(weight) AS weight"))
    )
    normalized = summed.withColumn(
        "weight", expr("weight / sum(weight) OVER (PARTITION BY src)")
    )
    return materialize_as_parquet(normalized.filter("weight > 0"))


def success_probability(outcomes: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """Return each `node`, its total `weight` and the `probability` that a walk from it ends in success.

    Each row of `outcomes` is a transition from `src` to `dst`. A null `dst` is an absorbing state, and `succeeds`
    gives its outcome. Every node must be able to reach an absorbing state.

    Each iteration squares the transition matrix with a self-join, doubling the steps covered, so a million steps take
    about twenty iterations. It stops once the unabsorbed probability, which bounds the error, is within `tolerance`.
    The table grows to one row per pair of connected nodes, so this scales to a site's pages but not to its products.
    """
    outcomes, num_partitions = materialize_as_parquet(outcomes), get_shuffle_partitions(
        outcomes.sparkSession
    )
    transitions = _transition_probabilities(outcomes)
    while (
        transitions.filter("dst IS NOT NULL")
        .selectExpr("coalesce(sum(weight), 0)")
        .collect()[0][0]
        > tolerance
    ):
        first_hop = transitions.filter("dst IS NOT NULL").selectExpr(
            "src", "dst AS via", "weight AS share"
        )
        second_hop = transitions.withColumnRenamed("src", "via").repartition(
            num_partitions, "via"
        )
        two_hop_paths = first_hop.repartition(num_partitions, "via").join(
            second_hop.hint("shuffle_hash"), "via"
        )
        two_hop_paths = two_hop_paths.selectExpr(
            "src", "dst", "succeeds", "share * weight AS weight"
        )
        transitions = _transition_probabilities(
            transitions.filter("dst IS NULL").unionByName(two_hop_paths)
        )

    totals = outcomes.groupBy("src").agg(expr("sum(weight) AS weight"))
    probabilities = transitions.groupBy("src").agg(
        expr("sum(if(succeeds, weight, 0)) AS probability")
    )
    return totals.join(probabilities, "src").withColumnRenamed("src", "node")
